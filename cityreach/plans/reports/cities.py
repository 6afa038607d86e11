"""Per-building results and city-level metrics."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit, percentile_approx, try_divide

from cityreach.domain.access import (
    BUILDING_LOCATION_COLUMNS,
    compute_building_access,
    to_building_points,
    get_served_buildings,
)
from cityreach.domain.analysis import FlatTables, read_results
from cityreach.domain.metrics import age_histogram, summarize_cities, aggregate_by_year
from cityreach.functions.projection import scale_factor, unproject_point
from cityreach.functions.years import known_year, whole_year
from cityreach.operators.hull import compute_hull_extents
from cityreach.sources.inputs import read_input, read_inputs, warn_empty_fallback
from cityreach.sources.scratch import materialize, output_folder
from cityreach.sources.tables import store


def building_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each served building's footprint, year, transit access and green access to ``building_results``.

    A building is served if a stop in the same city is within 5000 m, or if the city has no stops at all.
    """
    return store(
        read_results(spark, data_dir),
        f"{output_folder(spark, output_dir)}/building_results",
    )


def city_metrics(
    spark: SparkSession, data_dir: str, allow_missing: bool = False
) -> DataFrame:
    """Compute each city's transit, green space, street and building age metrics over its served buildings.

    With ``allow_missing``, an unreadable stop, green space or street table is logged and treated as empty.
    """
    return FlatTables.read(spark, data_dir, allow_missing).metrics()


def analyze_with_missing_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's fallback metrics by simulating missing stops, green spaces or streets.

    ``missing_source`` identifies the table treated as empty. A table that is actually unreadable is logged and
    treated as empty in every scenario, except for the buildings table, which raises an error.
    """
    tables = FlatTables.read(spark, data_dir, allow_missing=True)
    building_access = compute_building_access(
        tables.buildings, tables.transport_stops, tables.green_spaces
    )
    by_year = materialize(aggregate_by_year(building_access, "is_served"))
    served = by_year.filter("is_served")
    green = tables.green_spaces
    streets = tables.streets
    # Building access is computed once. Each scenario only removes the missing source's contribution to the totals.
    scenarios = {
        "transport_stops": (
            by_year.withColumns({"distances": lit(0), "near_transit": lit(0)}),
            green,
            streets,
        ),
        "green_spaces": (
            served.withColumn("near_green", lit(0)),
            green.limit(0),
            streets,
        ),
        "streets": (served, green, streets.limit(0)),
    }

    def summarize_without(source: str) -> DataFrame:
        warn_empty_fallback(source, "it is taken to be lost")
        return summarize_cities(*scenarios[source]).select(
            lit(source).alias("missing_source"),
            "city_id",
            "total_buildings",
            "avg_transport_distance",
            "transit_accessibility_pct",
            "total_green_area",
            "green_space_ratio",
            "green_accessibility_pct",
            "building_to_street_ratio",
        )

    return reduce(DataFrame.union, map(summarize_without, scenarios))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis status, input row counts and four key metrics for every listed city."""
    tables = FlatTables.read(spark, data_dir)
    return tables.summary(read_input(spark, data_dir, "cities"), tables.metrics())


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each city's served buildings by construction period."""
    by_year = _load_served_buildings(spark, data_dir, "year_built").groupBy(
        "city_id", whole_year().alias("year_built")
    )
    return age_histogram(by_year.agg(count("*").alias("buildings")))


def median_year_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.01
) -> DataFrame:
    """Estimate each city's median construction year with a quantile sketch, within a relative ``rank_error``."""
    median = percentile_approx(known_year(), 0.5, accuracy=int(1 / rank_error))
    by_city = _load_served_buildings(spark, data_dir, "year_built").groupBy("city_id")
    return by_city.agg(
        count(known_year()).alias("known_years"), median.alias("median_year")
    )


def city_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounding box (used by the green ratio) and convex hull area of each city's served buildings."""
    return (
        compute_hull_extents(
            to_building_points(_load_served_buildings(spark, data_dir)), "city_id"
        )
        .withColumn("city_area", expr("(max_x - min_x) * (max_y - min_y)"))
        .selectExpr(
            "city_id",
            "points AS building_count",
            "min_x",
            "max_x",
            "min_y",
            "max_y",
            "city_area",
            "least(hull_area, city_area) AS hull_area",
        )
    )


def projection_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the shared projection's distortion per city: scale factors, and projected vs. ground averages."""
    return (
        _load_served_buildings(spark, data_dir, "building_area")
        .select("*", *unproject_point("bldg_x", "bldg_y"))
        .withColumn("scale", scale_factor("lat"))
        .groupBy("city_id")
        .agg(
            F.min("scale").alias("min_scale"),
            F.max("scale").alias("max_scale"),
            avg("building_area").alias("avg_building_area"),
            avg(try_divide("building_area", F.pow("scale", 2))).alias(
                "ground_building_area"
            ),
            avg("nearest_distance").alias("avg_transport_distance"),
            avg(try_divide("nearest_distance", "scale")).alias(
                "ground_transport_distance"
            ),
        )
    )


def _load_served_buildings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    buildings, stops = read_inputs(spark, data_dir, "buildings", "transport_stops")
    return get_served_buildings(
        buildings.select(*BUILDING_LOCATION_COLUMNS, *columns), stops
    )
