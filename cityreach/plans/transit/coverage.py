"""Transit coverage and coverage gaps per city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, first, lit, when

from cityreach.domain.access import (
    STOP_NEARBY_RADIUS,
    STOP_MAX_DISTANCE,
    MAX_WALKING_DISTANCE,
    to_building_points,
    measure_access,
    to_stop_points,
)
from cityreach.functions.geometry import cell_of
from cityreach.operators.clustering import cluster_adjacent_cells
from cityreach.operators.cover import compute_disc_coverage
from cityreach.operators.siting import select_sites_greedily
from cityreach.sources.inputs import read_input, read_inputs

CURVE_RADII = [100, 200, 300, 400, 500, 600, 1000, STOP_MAX_DISTANCE]
DESERT_CELL_SIZE = 250


def transit_coverage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number and share of each city's buildings with a stop within each of ``CURVE_RADII``."""
    buildings, stops = read_inputs(spark, data_dir, "buildings", "transport_stops")
    smallest_radius = coalesce(
        *(when(col("nearest_distance") <= radius, radius) for radius in CURVE_RADII)
    )
    return (
        measure_access(buildings.drop("year_built"), stops)
        .groupBy("city_id", smallest_radius.alias("needed"))
        .agg(count("*").alias("buildings"), F.sum("building_area").alias("area"))
        .withColumn("radius", explode(lit(CURVE_RADII)))
        .groupBy("city_id", "radius")
        .agg(
            expr("sum(buildings) AS building_count"),
            expr("sum(IF(needed <= radius, buildings, 0)) AS covered"),
            expr("sum(IF(needed <= radius, area, 0)) AS covered_area"),
        )
        .withColumn("covered_pct", 100.0 * col("covered") / col("building_count"))
    )


def transit_cover_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the area within 100 m and within 600 m of any of a city's stops, in square metres, accurate to 1%."""
    stops = to_stop_points(read_input(spark, data_dir, "transport_stops"))
    discs = stops.withColumn(
        "radius", explode(lit([STOP_NEARBY_RADIUS, MAX_WALKING_DISTANCE]))
    )
    stop_counts = discs.groupBy("city_id", "radius").agg(count("*").alias("stop_count"))
    return stop_counts.join(
        compute_disc_coverage(discs, ["city_id"]), ["city_id", "radius"]
    )


def transit_deserts(
    spark: SparkSession, data_dir: str, limit: float = MAX_WALKING_DISTANCE
) -> DataFrame:
    """Find contiguous areas whose buildings have no stop within ``limit`` metres.

    The 250 m cells containing such buildings are clustered wherever they share a side or a corner. Each desert is
    identified by the smallest id among those buildings, and reports their count, footprint area and centroid.
    """
    cells = (
        _find_uncovered_buildings(spark, data_dir, limit)
        .withColumns(
            {
                "cell_x": cell_of("x", DESERT_CELL_SIZE),
                "cell_y": cell_of("y", DESERT_CELL_SIZE),
            }
        )
        .groupBy("cell_x", "cell_y", "city_id")
        .agg(
            F.min("building_id").alias("first_id"),
            count("*").alias("buildings"),
            F.sum("building_area").alias("footprint"),
            F.sum("x").alias("sum_x"),
            F.sum("y").alias("sum_y"),
        )
    )
    return (
        cluster_adjacent_cells(cells)
        .groupBy("component")
        .agg(
            F.min("first_id").alias("desert_id"),
            first("city_id").alias("city_id"),
            count("*").alias("cell_count"),
            F.sum("buildings").alias("building_count"),
            F.sum("footprint").alias("footprint_area"),
            (F.sum("sum_x") / F.sum("buildings")).alias("center_x"),
            (F.sum("sum_y") / F.sum("buildings")).alias("center_y"),
        )
        .drop("component")
    )


def new_stop_sites(spark: SparkSession, data_dir: str, picks: int = 5) -> DataFrame:
    """Greedily select ``picks`` new stops per city, each covering the most remaining buildings within 100 m.

    The candidates are the centres of the 100 m cells that contain an uncovered building.
    """
    return select_sites_greedily(
        _find_uncovered_buildings(spark, data_dir, STOP_NEARBY_RADIUS),
        STOP_NEARBY_RADIUS,
        picks,
    )


def _find_uncovered_buildings(
    spark: SparkSession, data_dir: str, limit: float
) -> DataFrame:
    buildings, stops = read_inputs(spark, data_dir, "buildings", "transport_stops")
    building_access = measure_access(
        buildings.drop("year_built"), stops, stop_reach=limit
    )
    return to_building_points(
        building_access.filter("nearest_distance IS NULL"), "building_area"
    )
