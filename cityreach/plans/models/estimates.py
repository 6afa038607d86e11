"""Impute sparse map attributes. Each prediction excludes the row's own label, so errors are out-of-sample."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    exp,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    ln,
    log1p,
    nullifzero,
    pmod,
    struct,
    when,
    xxhash64,
)

from cityreach.domain.features import (
    DEFAULT_STREET_WIDTH,
    FEATURE_KEY,
    project_layer_features,
)
from cityreach.functions.geometry import cell_of
from cityreach.functions.numbers import finite_or_null, parse_unsigned_decimal
from cityreach.functions.years import AS_OF_YEAR, EARLIEST_YEAR, known_year
from cityreach.operators.backoff import smoothed_mean, with_out_of_fold_means
from cityreach.operators.shapes import measure_shapes
from cityreach.operators.skew import join_figures, lookup_table, task_count
from cityreach.sources.inputs import read_input
from cityreach.sources.scratch import materialize, materialize_with, output_folder
from cityreach.sources.tables import store

log = logging.getLogger(__name__)

BUILDING_USES = (
    "house",
    "apartments",
    "garage",
    "shed",
    "commercial",
    "industrial",
    "school",
)

_CELL_KEY = ["cell_x", "cell_y", "city_id"]
# Sizes of the nested grid cells around a building, in metres, from coarsest to finest.
_YEAR_CELLS = (2000, 1000, 500, 250, 125)
_FALLBACK_YEAR = 1950
# Target rows per task, kept low because each task sorts its year histogram once per grid level.
_YEAR_ROWS_PER_TASK = 100_000
# Fixed-point scale for log widths. The log transform reduces the influence of outliers.
_LOG_SCALE_FACTOR = 1_000_000


def predict_building_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each building's construction year from its neighbours and return it with the known year, if any.

    Districts tend to be built at one time, so leave-one-out medians are smoothed hierarchically from the city down to
    the 125 m cell. Predictions are thus robust to an outlier such as a medieval church, but reflect an old district.
    The mean absolute errors of the model and the city median baseline are logged and stored as ``year_errors``.
    """
    min_cell_size = _YEAR_CELLS[-1]
    buildings = read_input(spark, data_dir, "buildings").select(
        "building_id",
        "city_id",
        known_year().alias("known_year"),
        cell_of("bldg_x", min_cell_size).alias("cell_x"),
        cell_of("bldg_y", min_cell_size).alias("cell_y"),
    )
    counts = (F.count("known_year").alias("count"), F.count("*").alias("buildings"))
    histogram, stats = materialize_with(
        buildings.groupBy(*_CELL_KEY, "known_year").agg(*counts), rows=F.count("*")
    )
    cell_stats = _middle_years_of_nested_cells(
        histogram, task_count(spark, stats["rows"], _YEAR_ROWS_PER_TASK)
    )
    city_stats = histogram.groupBy("city_id", "known_year").agg(
        F.sum("count").alias("count")
    )
    city_stats = _with_middle_years(
        city_stats, Window.partitionBy("city_id"), "in_city"
    )
    medians = (
        _leave_one_out_median(col(f"in_{level}"), col("known_year"))
        for level in ("city", *_YEAR_CELLS)
    )
    estimate = smoothed_mean(
        ((coalesce(median * count, lit(0)), count) for median, count in medians),
        _FALLBACK_YEAR,
    )
    predictions = materialize(
        join_figures(buildings, cell_stats, _CELL_KEY, "buildings")
        .join(
            lookup_table(city_stats.select("city_id", "in_city").distinct()), "city_id"
        )
        .withColumn(
            "predicted_year",
            least(greatest(estimate, lit(EARLIEST_YEAR)), lit(AS_OF_YEAR)),
        )
        .withColumn("city_median", _leave_one_out_median(col("in_city"), lit(None))[0])
        .select("building_id", "city_id", "known_year", "predicted_year", "city_median")
    )
    errors = predictions.selectExpr(
        "count(known_year) AS labels",
        "avg(abs(predicted_year - known_year)) AS held_out_error",
        "avg(abs(city_median - known_year)) AS city_median_error",
    )
    _report_metrics(errors, output_dir, "year_errors")
    return predictions.drop("city_median")


def predict_street_width(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each edge's width from its road class and lanes and return it with the stated width, if any.

    Edges of the same road share its width, so they are held out together. The mean absolute errors of the model and
    the default width baseline are logged and stored as ``width_errors``.
    """
    edges = read_input(spark, data_dir, "street_edges").withColumn(
        "stated_width", nullifzero(parse_unsigned_decimal("width"))
    )
    # Both predictors are free text, so hash them into a fixed number of buckets.
    predictors = {
        "road_class": pmod(xxhash64("highway"), lit(1024)),
        "lane_class": pmod(xxhash64("lanes"), lit(128)),
    }
    stated_width = col("stated_width")
    label = floor(
        _LOG_SCALE_FACTOR * ln(finite_or_null(stated_width) / DEFAULT_STREET_WIDTH)
    )
    predictions = (
        with_out_of_fold_means(
            edges.withColumns(predictors),
            {"log_width": label},
            list(predictors),
            unit="way_id",
        )
        .withColumn(
            "predicted_width",
            DEFAULT_STREET_WIDTH * exp(col("log_width") / _LOG_SCALE_FACTOR),
        )
        .select("edge_id", "city_id", "stated_width", "predicted_width")
    )
    errors = predictions.agg(
        F.count(stated_width).alias("labels"),
        avg(F.abs(stated_width - col("predicted_width"))).alias("held_out_error"),
        avg(F.abs(stated_width - DEFAULT_STREET_WIDTH)).alias("default_width_error"),
    )
    _report_metrics(errors, output_dir, "width_errors")
    return predictions


def classify_building_use(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each building as one of ``BUILDING_USES`` and return the prediction with the tagged use, if any.

    Predicts the most common use among other buildings with similar footprint area, floor count and address presence.
    A feature's duplicates in other cities are held out with it. The accuracy and the majority class baseline are
    logged and stored as ``use_accuracy``.
    """
    tags = col("tags")
    footprints = project_layer_features(
        read_input(spark, data_dir, "map_features"), "building"
    ).select(
        *FEATURE_KEY,
        when(tags["building"].isin(*BUILDING_USES), tags["building"]).alias(
            "stated_use"
        ),
        floor(
            3 * log1p(greatest(tags["building:levels"].try_cast("int"), lit(0)))
        ).alias("floors"),
        coalesce(tags["addr:street"], tags["addr:housenumber"])
        .isNotNull()
        .alias("has_address"),
        "geom_type",
        "shapes",
    )
    # Bin floors and areas on a log scale to keep cardinality low. Each size class spans a doubling of the area.
    size_bins = (
        "floor(log2(1 + area)) AS size_class",
        "floor(3 * log2(1 + area)) % 3 AS size_step",
    )
    buildings = materialize(measure_shapes(footprints).selectExpr("*", *size_bins))

    one_hot_labels = {
        use: (col("stated_use") == use).cast("int") for use in BUILDING_USES
    }
    max_probability = greatest(*BUILDING_USES)
    predicted_use = coalesce(
        *(when(col(use) == max_probability, use) for use in BUILDING_USES)
    )
    predictors = ["size_class", "floors", "size_step", "has_address"]
    predictions = with_out_of_fold_means(
        buildings, one_hot_labels, predictors, unit="feature_id"
    ).select(*FEATURE_KEY, "stated_use", predicted_use.alias("predicted_use"))
    accuracy = (
        predictions.filter("stated_use IS NOT NULL")
        .groupBy("stated_use")
        .agg(
            expr("count(*) AS labels"),
            expr("count_if(predicted_use = stated_use) AS hits"),
        )
        .selectExpr(
            "coalesce(sum(labels), 0) AS labels",
            "sum(hits) / sum(labels) AS held_out_accuracy",
            "max(labels) / sum(labels) AS commonest_use_share",
        )
    )
    _report_metrics(accuracy, output_dir, "use_accuracy")
    return predictions


def _with_middle_years(histogram: DataFrame, group: WindowSpec, name: str) -> DataFrame:
    """Add a struct with the group's count of known years ``n`` and the three ``years`` starting at rank ``n // 2``."""
    # Use the same ordering for both window sums so they share one sort.
    by_year = group.orderBy("known_year")
    all_years = by_year.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = {
        "n": F.sum("count").over(all_years),
        "up_to_year": F.sum("count").over(by_year),
    }
    years = (
        F.min(expr(f"IF(up_to_year >= n DIV 2 + {offset}, known_year, NULL)")).over(
            group
        )
        for offset in range(3)
    )
    return histogram.withColumns(counts).withColumn(
        name, struct("n", array(*years).alias("years"))
    )


def _leave_one_out_median(median_stats: Column, own: Column) -> tuple[Column, Column]:
    """Return the median and count of a group's years, excluding the row's ``own`` year if it is not null."""

    def year_at_rank(rank: Column) -> Column:
        index = (rank - floor(median_stats.n / 2)).cast("int")
        year = get(median_stats.years, index)
        return when(year >= own, get(median_stats.years, index + 1)).otherwise(year)

    count = median_stats.n - own.isNotNull().cast("int")
    return (
        year_at_rank(ceil(count / 2)) + year_at_rank(floor(count / 2) + 1)
    ) / 2, count


def _middle_years_of_nested_cells(
    histogram: DataFrame, num_partitions: int
) -> DataFrame:
    """Return each finest cell's ``buildings`` count and the middle years of each enclosing cell as ``in_<size>``.

    Repartitions explicitly by the coarsest cell, because AQE sizes partitions by shuffled bytes, which are far fewer
    than the bytes sorted. Skew is bounded: any cell has at most one row per finest cell and year.
    """
    grid_keys, stat_columns = [], []
    for size in _YEAR_CELLS:
        scale = size // _YEAR_CELLS[-1]
        histogram = histogram.withColumns(
            {
                f"x_{size}": cell_of("cell_x", scale),
                f"y_{size}": cell_of("cell_y", scale),
            }
        )
        # Include the coarser cells in the partition keys so the window reuses their shuffle.
        grid_keys += [f"x_{size}", f"y_{size}"]
        if size == _YEAR_CELLS[0]:
            histogram = histogram.repartition(num_partitions, *grid_keys, "city_id")
        histogram = _with_middle_years(
            histogram, Window.partitionBy(*grid_keys, "city_id"), f"in_{size}"
        )
        stat_columns.append(f"in_{size}")
    return (
        histogram.groupBy(*_CELL_KEY, *grid_keys, *stat_columns)
        .agg(F.sum("buildings").alias("buildings"))
        .drop(*grid_keys)
    )


def _report_metrics(
    metrics: DataFrame, output_dir: str | None, table_name: str
) -> None:
    stored = store(
        metrics,
        f"{output_folder(metrics.sparkSession, output_dir)}/{table_name}",
        partition_by=(),
    )
    log.info("%s: %s", table_name, stored.first().asDict())
