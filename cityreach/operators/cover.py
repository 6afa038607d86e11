"""Union area of many overlapping shapes, estimated with parallel scanlines.

Each shape is converted to the spans where it intersects the scanlines. Spans on a scanline are merged with a running
maximum, and the area is their total length times the scanline spacing. Shapes are never compared pairwise.
Coordinates along and across the scanlines are in units of the spacing, so scanline n is at height n.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    rint,
    sequence,
    sqrt,
    try_divide,
    when,
)

from cityreach.operators.shapes import explode_rings, explode_segments, measure_shapes
from cityreach.operators.skew import lookup_table, task_count
from cityreach.sources.scratch import materialize_with

# Scanlines are split into buckets and span endpoints are rounded to ticks, which bounds the rows per window partition.
_SCANLINE_BUCKET_LENGTH = 4096
_TICKS_PER_UNIT = 64
# Perpendicular to the scanlines, a union of discs is at least two radii thick everywhere, and sampling misses less
# than one spacing of that. Including tick rounding, the error stays below 1%.
_SCANLINES_PER_RADIUS = 52
_DISCS_PER_TASK = 20_000
# Rotate the scanlines so that they are not parallel to the edges of axis-aligned plots.
_COS, _SIN = math.cos(0.4), math.sin(0.4)


def compute_disc_coverage(discs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``covered_area`` of discs centred on ``x``, ``y`` per key and ``radius``, accurate to within 1%."""
    group_keys = [*keys, "radius"]
    scaled_x = col("x") / col("spacing")
    scaled_y = col("y") / col("spacing")
    scanlines = sequence(
        ceil(scaled_y - _SCANLINES_PER_RADIUS), floor(scaled_y + _SCANLINES_PER_RADIUS)
    )
    half_chord = sqrt(
        greatest(lit(0.0), _SCANLINES_PER_RADIUS**2 - F.pow(col("line") - scaled_y, 2))
    )
    centres, metrics = materialize_with(
        discs.select(*group_keys, "x", "y").distinct(), rows=count("*")
    )
    spans = (
        centres.repartition(
            task_count(discs.sparkSession, metrics["rows"], _DISCS_PER_TASK)
        )
        .withColumn("spacing", col("radius") / _SCANLINES_PER_RADIUS)
        .withColumn("line", explode(scanlines))
        .withColumns({"enter": scaled_x - half_chord, "leave": scaled_x + half_chord})
    )
    return _compute_union_area(spans, group_keys)


def compute_polygon_coverage(
    polygons: DataFrame,
    keys: Sequence[str],
    id_column: str,
    rel_tol: float,
    abs_tol: float,
) -> DataFrame:
    """Compute the ``covered_area`` of the polygons' ``shapes`` per key, excluding holes.

    The error is at most ``rel_tol`` times the true area or ``abs_tol``, whichever is larger. Each scanline represents
    the band around it. Spans where a polygon fills the band give a lower bound, and spans where it intersects the band
    give an upper bound, regardless of edge direction. The result is their midpoint. Groups outside the tolerance are
    recomputed with finer spacing. Edges covered by other polygons add no error, so heavy overlap needs no extra lines.
    """

    def allowed_error(true_area: Column) -> Column:
        return greatest(rel_tol * true_area, lit(abs_tol))

    # The error per unit of edge length is about a third of the spacing, so this leaves some headroom for overlaps.
    initial_spacing = try_divide(
        2 * allowed_error(F.sum("area")), F.sum("length")
    ).alias("spacing")
    spacings = (
        measure_shapes(polygons.select(*keys, id_column, "geom_type", "shapes"))
        .groupBy(*keys)
        .agg(initial_spacing)
    )
    lower, upper = col("lower"), col("upper")
    midpoint = (lower + upper) / 2
    error = (upper - lower) / 2
    has_converged = error <= allowed_error(lower)
    results = []
    while True:
        spacings = lookup_table(spacings.filter("spacing IS NOT NULL"))
        spans = _compute_bounding_spans(
            polygons.join(spacings, list(keys)), keys, id_column
        )
        bounds, metrics = materialize_with(
            _compute_union_area(spans, [*keys, "is_inner"])
            .groupBy(*keys)
            .agg(
                expr("max(IF(is_inner, covered_area, 0)) AS lower"),
                F.max("covered_area").alias("upper"),
            ),
            open=count_if(~has_converged),
        )
        results.append(
            bounds.filter(has_converged).select(*keys, midpoint.alias("covered_area"))
        )
        if not metrics["open"]:
            return reduce(DataFrame.union, results)
        next_spacing = col("spacing") * least(
            0.8 * allowed_error(midpoint) / error, lit(0.7)
        )
        spacings = (
            bounds.filter(~has_converged)
            .join(spacings, list(keys))
            .select(*keys, next_spacing.alias("spacing"))
        )


def _compute_bounding_spans(
    polygons: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Return the spans where a shape intersects each scanline's band and, flagged ``is_inner``, where it fills it."""

    def interpolate_edge(height: str, default_fraction: int) -> Column:
        fraction = f"coalesce(try_divide({height} - a_height, b_height - a_height), {default_fraction})"
        return expr(
            f"a_along + (b_along - a_along) * least(greatest({fraction}, 0), 1)"
        )

    scanline_key = ["line", id_column, *keys, "shape_no"]
    clipped_endpoints = (
        interpolate_edge("line - 0.5D", 0),
        interpolate_edge("line + 0.5D", 1),
    )
    # Emit one start event and one end event for each band that an edge intersects.
    events = (
        explode_segments(
            explode_rings(polygons).withColumn("geom_type", lit("Polygon"))
        )
        .select(
            "*",
            *_to_scanline_units("ax", "ay", "a"),
            *_to_scanline_units("bx", "by", "b"),
        )
        .selectExpr(
            "*",
            "least(a_height, b_height) AS low",
            "greatest(a_height, b_height) AS high",
        )
        # Explode in two steps to avoid building huge arrays for long edges.
        .selectExpr(
            "*",
            f"explode(sequence(floor(low + 0.5D), floor(high + 0.5D), {_SCANLINE_BUCKET_LENGTH})) AS first_line",
        )
        .selectExpr(
            "*",
            f"explode(sequence(first_line, least(first_line + {_SCANLINE_BUCKET_LENGTH - 1}, floor(high + 0.5D)))) line",
        )
        .withColumns(
            {"begin": least(*clipped_endpoints), "end": greatest(*clipped_endpoints)}
        )
        .selectExpr("*", "int(low <= line AND line < high) AS crosses_line")
        .selectExpr(
            *scanline_key,
            "spacing",
            "ring_no",
            "stack(2, begin, 1, crosses_line, end, -1, 0) AS (at, edges, crosses)",
        )
    )
    # A ring's crossings alternate between entry and exit. Depth is 1 only inside the exterior ring and outside holes.
    event_order = ["at", "ring_no", desc("edges"), "crosses"]
    ring_window = (
        Window.partitionBy(*scanline_key, "ring_no")
        .orderBy(*event_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    scanline_window = Window.partitionBy(*scanline_key).orderBy(*event_order)
    enters_shape = (F.sum("crosses").over(ring_window) % 2 == 1) == (
        col("ring_no") == 0
    )
    # Expand outer spans and shrink inner spans by half a tick, so that rounding cannot narrow the bounds.
    margin = 0.5 / _TICKS_PER_UNIT
    return (
        events.repartition(*scanline_key)
        .withColumn(
            "step", when(enters_shape, col("crosses")).otherwise(-col("crosses"))
        )
        .withColumns(
            {
                name: F.sum(delta).over(scanline_window)
                for name, delta in (("depth", "step"), ("open", "edges"))
            }
        )
        .withColumn("to", lead("at").over(scanline_window))
        .filter("at < to AND (depth = 1 OR open > 0)")
        .withColumn(
            "is_inner", explode(expr("IF(open > 0, array(false), array(false, true))"))
        )
        .withColumn("inward", when(col("is_inner"), margin).otherwise(-margin))
        .selectExpr(
            "line",
            *keys,
            "spacing",
            "is_inner",
            "at + inward AS enter",
            "to - inward AS leave",
        )
        .filter("enter < leave")
    )


def _to_scanline_units(x: str, y: str, prefix: str) -> tuple[Column, Column]:
    rotated_x = (col(x) * _COS + col(y) * _SIN) / col("spacing")
    rotated_y = (col(y) * _COS - col(x) * _SIN) / col("spacing")
    return rotated_x.alias(f"{prefix}_along"), rotated_y.alias(f"{prefix}_height")


def _compute_union_area(spans: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    def to_tick(position: str) -> Column:
        offset = col(position) - col("stretch") * _SCANLINE_BUCKET_LENGTH
        return rint(
            least(greatest(offset, lit(0)), lit(_SCANLINE_BUCKET_LENGTH))
            * _TICKS_PER_UNIT
        ).cast("int")

    bucket_key = ["line", "stretch", *group_keys, "spacing"]
    buckets = sequence(
        floor(col("enter") / _SCANLINE_BUCKET_LENGTH),
        floor(col("leave") / _SCANLINE_BUCKET_LENGTH),
    )
    preceding_window = (
        Window.partitionBy(*bucket_key)
        .orderBy("first_tick")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("stretch", explode(buckets))
        .groupBy(*bucket_key, to_tick("enter").alias("first_tick"))
        .agg(F.max(to_tick("leave")).alias("last_tick"))
        .withColumn("covered_so_far", F.max("last_tick").over(preceding_window))
        .selectExpr(
            "*",
            "greatest(0, last_tick - greatest(first_tick, covered_so_far)) AS new_ticks",
        )
        .groupBy(*group_keys)
        .agg(
            (F.sum("new_ticks") / _TICKS_PER_UNIT * F.pow(F.max("spacing"), 2)).alias(
                "covered_area"
            )
        )
    )
