"""Distributions of access metrics across each city's buildings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    greatest,
    inline,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from cityreach.domain.access import (
    GREEN_NEARBY_RADIUS,
    BUILDING_LOCATION_COLUMNS,
    STOP_NEARBY_RADIUS,
    has_green_nearby,
    has_transit_nearby,
    measure_access,
)
from cityreach.domain.analysis import read_results
from cityreach.functions.numbers import percentage_where
from cityreach.functions.years import age_period
from cityreach.operators.ranking import compute_running_totals, sample_groups
from cityreach.sources.inputs import read_inputs
from cityreach.sources.scratch import materialize

LEGEND_PERCENTILES = [20, 40, 60, 80, 95]
# Gives a relative rank error of at most 0.1%.
_SKETCH_ACCURACY = 1000


def access_by_age_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transit and green access by city and construction period, to compare old and new neighbourhoods."""
    return (
        read_results(spark, data_dir)
        .groupBy("city_id", age_period().alias("age_period"))
        .agg(
            count("*").alias("building_count"),
            avg("building_area").alias("avg_building_area"),
            avg("nearest_distance").alias("avg_transport_distance"),
            avg("nearest_green_distance").alias("avg_green_distance"),
            percentage_where(has_transit_nearby()).alias("transit_accessibility_pct"),
            percentage_where(has_green_nearby()).alias("green_accessibility_pct"),
        )
    )


def access_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact p10/p50/p90 and Gini coefficient of stop distance and nearby green area per city.

    In the pairwise Gini sum, a value is added once for each smaller value and subtracted once for each larger
    one, so the sum can be computed from ranks without a self-join.
    """
    results = read_results(spark, data_dir).fillna(0, ["nearby_green_area"])
    values = _unpivot_measures(results, "nearest_distance", "nearby_green_area")
    group_cols = ["city_id", "measure"]
    ranked = compute_running_totals(
        values, "value", {"copies": lit(1)}, {"city": group_cols}
    )

    value, frequency, n_below, n_total = map(
        col, ("value", "copies", "city_copies_below", "city_copies")
    )
    n_above = n_total - n_below - frequency
    gini = try_divide(
        F.sum(value * frequency * (n_below - n_above)),
        F.sum(frequency) * F.sum(value * frequency),
    )

    def percentile(p: int) -> Column:
        return F.min(when(100 * (n_below + frequency) >= p * n_total, value)).alias(
            f"p{p}"
        )

    return ranked.groupBy(*group_cols).agg(
        F.sum(frequency).alias("building_count"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean_value"),
        percentile(10),
        percentile(50),
        percentile(90),
        greatest(gini, lit(0.0)).alias("gini"),
    )


def distance_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute map legend class breaks as the approximate ``LEGEND_PERCENTILES`` of each building metric per city."""
    measures = ("nearest_distance", "nearest_green_distance", "nearby_green_area")
    breaks = percentile_approx(
        "value", [p / 100 for p in LEGEND_PERCENTILES], _SKETCH_ACCURACY
    )
    return (
        _unpivot_measures(read_results(spark, data_dir), *measures)
        .groupBy("city_id", "measure")
        .agg(count("*").alias("value_count"), breaks.alias("breaks"))
        .select(
            "*",
            inline(arrays_zip(lit(LEGEND_PERCENTILES), "breaks")).alias(
                "percentile", "estimate"
            ),
        )
        .select("city_id", "measure", "percentile", "value_count", "estimate")
    )


def sampled_access_estimate(
    spark: SparkSession, data_dir: str, sample_size: int = 2000, seed: int = 0
) -> DataFrame:
    """Estimate each city's transit and green coverage from a uniform sample of all its buildings.

    The default sample size gives a standard error of at most 1.2 percentage points. Sampling is deterministic for
    a given seed.
    """
    buildings, stops, green = read_inputs(
        spark, data_dir, "buildings", "transport_stops", "green_spaces"
    )
    sample = sample_groups(
        buildings.select(*BUILDING_LOCATION_COLUMNS),
        ["city_id"],
        "building_id",
        sample_size,
        seed,
    )
    return (
        measure_access(
            materialize(sample),
            stops,
            green,
            stop_reach=STOP_NEARBY_RADIUS,
            green_reach=GREEN_NEARBY_RADIUS,
        )
        .groupBy("city_id")
        .agg(
            F.max("group_size").alias("building_count"),
            count("*").alias("sample_size"),
            percentage_where(has_transit_nearby()).alias("transit_pct"),
            percentage_where(has_green_nearby()).alias("green_pct"),
        )
    )


def _unpivot_measures(results: DataFrame, *measures: str) -> DataFrame:
    return results.unpivot("city_id", list(measures), "measure", "value").filter(
        "value IS NOT NULL"
    )
