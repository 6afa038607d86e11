"""Green space metrics based on full geometries, which expose the error in centroid distances and summed areas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cityreach.domain.access import GREEN_MAX_DISTANCE
from cityreach.domain.features import FEATURE_KEY, locate_features
from cityreach.domain.greenery import (
    get_building_centroids,
    deduplicate_green_spaces,
    with_edge_distance,
)
from cityreach.functions.geometry import is_polygon
from cityreach.operators.cover import compute_polygon_coverage
from cityreach.operators.shapes import measure_shapes
from cityreach.operators.skew import repartition_small_scan
from cityreach.session import run_concurrently
from cityreach.sources.inputs import read_input


def green_double_counting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each city's green area is double-counted from features tagged as both landuse and leisure."""
    return (
        locate_features(read_input(spark, data_dir, "map_features"), "green")
        .groupBy("city_id")
        .agg(
            expr("count(*) AS green_features"),
            expr("count_if(size(rules) > 1) AS double_tagged"),
            expr("sum(area * size(rules)) AS total_green_area"),
            expr("sum(area) AS single_count_area"),
            expr(
                "coalesce(try_divide(100 * sum(IF(size(rules) > 1, area, 0)), sum(area)), 0) AS overcount_pct"
            ),
        )
    )


def green_cover_dissolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's dissolved green area (overlaps counted once) alongside the sum of the individual areas.

    The dissolved area is a scanline estimate, accurate to within 1% or 500 square metres.
    """
    spaces = deduplicate_green_spaces(read_input(spark, data_dir, "map_features"))
    area_totals = (
        measure_shapes(spaces)
        .groupBy("city_id")
        .agg(expr("sum(area * listings) AS total_green_area"))
    )
    coverage = compute_polygon_coverage(
        repartition_small_scan(spaces).filter(is_polygon()),
        ["city_id"],
        "green_id",
        0.01,
        500.0,
    )
    return area_totals.join(coverage, "city_id", "left").fillna(0, ["covered_area"])


def green_edge_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building's distance to the nearest green space edge: 0 inside a space, null beyond 1000 m.

    The centroid of a forest can be kilometres from the houses that border it.
    """
    features = read_input(spark, data_dir, "map_features")
    spaces, buildings = run_concurrently(
        spark,
        lambda: deduplicate_green_spaces(features),
        lambda: get_building_centroids(features),
    )
    return with_edge_distance(buildings, spaces, GREEN_MAX_DISTANCE).select(
        *FEATURE_KEY, "edge_distance"
    )
