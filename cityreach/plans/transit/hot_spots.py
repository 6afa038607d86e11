"""Hot spot analysis: neighbourhoods whose transit access differs significantly from the rest of their city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from cityreach.domain.access import BUILDING_LOCATION_COLUMNS, measure_access
from cityreach.functions.geometry import cell_of
from cityreach.operators.skew import lookup_table
from cityreach.sources.inputs import read_inputs
from cityreach.sources.scratch import materialize

# Two-tailed critical value at the 5% significance level.
Z_SCORE_THRESHOLD = 1.96
# A standard deviation below this many metres is treated as rounding error.
_MIN_STDDEV = 0.001

_CELL_KEY = ["city_id", "cell_x", "cell_y"]


def transit_hot_spots(
    spark: SparkSession, data_dir: str, cell_size: float = 250.0
) -> DataFrame:
    """Classify each grid cell with served buildings by whether stops are significantly "far" or "near" around it.

    The ``z_score`` is the Gi* statistic (Ord and Getis, 1995) of the cells' mean distances to a stop. It compares each
    cell's 3x3 neighbourhood with all cells of its city, so it detects clusters rather than single outliers.
    If a city's cells have no variance, the z-score is null and every cell is "ordinary".
    """
    buildings, stops = read_inputs(spark, data_dir, "buildings", "transport_stops")
    cells = materialize(
        measure_access(buildings.select(*BUILDING_LOCATION_COLUMNS), stops)
        .filter("nearest_distance IS NOT NULL")
        .withColumns(
            {
                "cell_x": cell_of("bldg_x", cell_size),
                "cell_y": cell_of("bldg_y", cell_size),
            }
        )
        .groupBy(*_CELL_KEY)
        .agg(
            count("*").alias("building_count"),
            avg("nearest_distance").alias("avg_distance"),
        )
    )
    city_stats = cells.groupBy("city_id").agg(
        count("*").alias("city_cells"),
        avg("avg_distance").alias("city_mean"),
        stddev_pop("avg_distance").alias("city_deviation"),
    )
    neighbour_coords = {
        name: explode(sequence(col(name) - 1, col(name) + 1))
        for name in ("cell_x", "cell_y")
    }
    neighbourhood_totals = (
        cells.withColumns(neighbour_coords)
        .groupBy(*_CELL_KEY)
        .agg(count("*").alias("cells"), F.sum("avg_distance").alias("total"))
    )
    standard_error = expr(
        "city_deviation * sqrt(try_divide(cells * (city_cells - cells), city_cells - 1))"
    )
    diff_from_expected = when(
        col("city_deviation") >= _MIN_STDDEV, expr("total - cells * city_mean")
    )
    z_score = try_divide(diff_from_expected, standard_error)
    category = (
        when(z_score >= Z_SCORE_THRESHOLD, "far")
        .when(z_score <= -Z_SCORE_THRESHOLD, "near")
        .otherwise("ordinary")
    )
    return (
        cells.join(neighbourhood_totals, _CELL_KEY)
        .join(lookup_table(city_stats), "city_id")
        .select(*cells.columns, z_score.alias("z_score"), category.alias("stops_are"))
    )
