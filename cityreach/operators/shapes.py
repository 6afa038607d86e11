"""Explode planar geometries into rings and segments, and aggregate them into area, length and centroid.

The input has a ``geom_type`` and ``shapes``: lists of rings, which are lists of ``(x, y)`` vertices. The first ring
of a shape is its exterior and the others are holes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, greatest, lit, pmod, size, when

from cityreach.functions.geometry import LINE_TYPE, distance, is_polygon

# Rings that cancel out leave a rounding error of up to this fraction of their swept area, which is treated as zero.
_AREA_EPSILON = 1e-12


def explode_rings(features: DataFrame) -> DataFrame:
    """Return one row per ``ring``, with 0-based ``shape_no`` and ``ring_no``. Null shapes yield one row of nulls."""
    return (
        features.selectExpr("*", "posexplode_outer(shapes) AS (shape_no, shape)")
        .selectExpr("*", "posexplode_outer(shape) AS (ring_no, ring)")
        .drop("shapes", "shape")
    )


def explode_segments(rings: DataFrame) -> DataFrame:
    """Return one row per vertex, holding the segment from ``ax``, ``ay`` to the vertex ``bx``, ``by``.

    Polygon rings are closed. The first vertex of a line and the vertices of any other type yield zero-length segments.
    """
    vertex_no = col("vertex_no")
    start_index = (
        when(is_polygon(), pmod(vertex_no - 1, size("ring")))
        .when(col("geom_type") == LINE_TYPE, greatest(vertex_no - 1, lit(0)))
        .otherwise(vertex_no)
    )
    return (
        rings.selectExpr("*", "posexplode_outer(ring) AS (vertex_no, b)")
        .withColumn("a", get("ring", start_index))
        .selectExpr("*", "a.x AS ax", "a.y AS ay", "b.x AS bx", "b.y AS by")
        .drop("ring", "a", "b")
    )


def measure_shapes(features: DataFrame) -> DataFrame:
    """Replace ``geom_type`` and ``shapes`` with ``area``, ``length`` and the centroid ``x``, ``y``.

    Shape areas are added and holes subtracted, regardless of winding order. If the area is zero, the centroid is
    that of the boundary. If the length is also zero, it is the mean of the vertices.

    The other columns must identify a feature, and duplicate rows count once. Segments are partially aggregated
    before the shuffle, so only a few values per ring are shuffled.
    """
    feature_key = [
        name for name in features.columns if name not in ("geom_type", "shapes")
    ]
    # Use each ring's first vertex as its origin, since products of coordinates in the millions would lose precision.
    rings = explode_rings(features).selectExpr(
        "*", "ring[0].x AS origin_x", "ring[0].y AS origin_y"
    )
    ring_key = [*feature_key, "shape_no", "ring_no", "origin_x", "origin_y"]
    ring_sums = (
        explode_segments(rings)
        .selectExpr(
            *ring_key,
            "geom_type",
            "vertex_no",
            "ax - origin_x AS ax",
            "ay - origin_y AS ay",
            "bx - origin_x AS bx",
            "by - origin_y AS by",
        )
        .withColumn("triangle", when(is_polygon(), expr("(ax * by - bx * ay) / 2")))
        .withColumn("step", distance("ax", "ay", "bx", "by"))
        .groupBy(*ring_key)
        .agg(
            expr("count_if(vertex_no = 0) AS copies"),
            expr("sum(abs(ax * by)) AS swept"),
            expr("sum(triangle) AS area"),
            expr("sum(triangle * (ax + bx)) / 3 AS area_x"),
            expr("sum(triangle * (ay + by)) / 3 AS area_y"),
            expr("sum(step) AS length"),
            expr("sum(step * (ax + bx)) / 2 AS length_x"),
            expr("sum(step * (ay + by)) / 2 AS length_y"),
            expr("count(*) AS vertices"),
            expr("sum(bx) AS vertices_x"),
            expr("sum(by) AS vertices_y"),
        )
    )
    feature_sums = (
        ring_sums.selectExpr("*", "sign(area) * IF(ring_no = 0, 1, -1) AS sign")
        .groupBy(*feature_key)
        .agg(
            expr("max(copies) AS copies"),
            expr(f"sum(sign * area) > {_AREA_EPSILON} * sum(swept) AS has_area"),
            expr("sum(sign * area) AS area"),
            expr("sum(sign * (area_x + area * origin_x)) AS area_x"),
            expr("sum(sign * (area_y + area * origin_y)) AS area_y"),
            expr("sum(length) AS length"),
            expr("sum(length_x + length * origin_x) AS length_x"),
            expr("sum(length_y + length * origin_y) AS length_y"),
            expr("sum(vertices_x + vertices * origin_x) / sum(vertices) AS mean_x"),
            expr("sum(vertices_y + vertices * origin_y) / sum(vertices) AS mean_y"),
        )
    )
    return feature_sums.selectExpr(
        *feature_key,
        "IF(has_area, area / copies, 0) AS area",
        "try_divide(length, copies) AS length",
        "CASE WHEN has_area THEN area_x / area WHEN length > 0 THEN length_x / length ELSE mean_x END AS x",
        "CASE WHEN has_area THEN area_y / area WHEN length > 0 THEN length_y / length ELSE mean_y END AS y",
    )
