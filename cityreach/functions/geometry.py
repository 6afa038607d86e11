"""Validation of geometry stored as nested arrays (shapes, rings, vertices), and planar geometry helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    exists,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    hypot,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from cityreach.functions.reuse import built_once

USABLE = "usable"
# Geometry types whose rings are closed and enclose an area.
POLYGON_TYPES = ("Polygon", "MultiPolygon")
LINE_TYPE = "LineString"


def is_polygon(geom_type: str = "geom_type") -> Column:
    """Return true if the geometry type is in ``POLYGON_TYPES``."""
    return col(geom_type).isin(*POLYGON_TYPES)


def has_bad_vertex(vertices: Column | str) -> Column:
    """Return true if any ``(lon, lat)`` vertex or coordinate is null, NaN, out of range or at a pole."""
    return exists(
        vertices,
        lambda v: ~((F.abs(v.lon) <= 180) & (F.abs(v.lat) < 90)).eqNullSafe(True),
    )


@built_once
def geometry_status(geometry: str = "geometry") -> Column:
    """Return the geometry's validation status: "missing", "empty", "bad_vertex" or "usable"."""
    shapes = col(geometry)
    has_empty_part = exists(
        shapes, lambda shape: _is_empty(shape) | exists(shape, _is_empty)
    )
    return (
        when(shapes.isNull(), "missing")
        .when(_is_empty(shapes) | has_empty_part, "empty")
        .when(exists(shapes, lambda shape: exists(shape, has_bad_vertex)), "bad_vertex")
        .otherwise(USABLE)
    )


def is_usable(geometry: str = "geometry") -> Column:
    """Return true if the geometry can be projected and measured."""
    return geometry_status(geometry) == USABLE


def vertex_count(geometry: str = "geometry") -> Column:
    """Count the non-null vertices, even if the geometry is not usable."""
    rings = array_compact(flatten(array_compact(geometry)))
    return coalesce(array_size(array_compact(flatten(rings))), lit(0))


@built_once
def line_length(line: str) -> Column:
    """Return the total length of the segments between consecutive ``(x, y)`` vertices."""
    segment_lengths = zip_with(
        line, F.slice(line, 2, F.size(line)), lambda a, b: hypot(b.x - a.x, b.y - a.y)
    )
    return aggregate(
        segment_lengths, lit(0.0), lambda acc, length: acc + coalesce(length, lit(0.0))
    )


def norm(dx: Column, dy: Column) -> Column:
    """Return the Euclidean norm. Unlike ``hypot``, this is correctly rounded, so equal distances tie exactly."""
    return sqrt(dx * dx + dy * dy)


@built_once
def distance(x: str, y: str, other_x: str, other_y: str) -> Column:
    """Return the Euclidean distance between two planar points."""
    return norm(col(x) - col(other_x), col(y) - col(other_y))


def segment_distance() -> Column:
    """Return the distance from point (``x``, ``y``) to the segment from (``ax``, ``ay``) to (``bx``, ``by``)."""
    dx, dy, px, py = map(expr, ("bx - ax", "by - ay", "x - ax", "y - ay"))
    fraction = least(
        greatest(try_divide(px * dx + py * dy, dx * dx + dy * dy), lit(0.0)), lit(1.0)
    )
    return norm(px - fraction * dx, py - fraction * dy)


def clip_ring(ring: Column, axis: str, limit: Column, side: int) -> Column:
    """Clip a ring to a half-plane using the Sutherland-Hodgman algorithm.

    Keeps the part whose ``axis`` coordinate (x or y) is above (``side=1``) or below (``side=-1``) ``limit``.
    """

    def clip_edge(b: Column, index: Column) -> Column:
        a = ring[pmod(index - 1, F.size(ring))]
        a_inside, b_inside = (side * (vertex[axis] - limit) >= 0 for vertex in (a, b))
        fraction = (limit - a[axis]) / (b[axis] - a[axis])
        intersection = struct(
            *((a[name] + fraction * (b[name] - a[name])).alias(name) for name in "xy")
        )
        return array(when(a_inside != b_inside, intersection), when(b_inside, b))

    return F.filter(flatten(transform(ring, clip_edge)), isnotnull)


@built_once
def cell_of(coordinate: str, size: float) -> Column:
    """Return the column or row index of the grid cell containing a coordinate, which may be negative."""
    return floor(col(coordinate) / size)


@built_once
def cells_near(coordinate: str, margin: float, size: float) -> Column:
    """Explode a coordinate into the column or row indices of all grid cells within ``margin`` of it."""
    position = col(coordinate)
    return explode(
        sequence(floor((position - margin) / size), floor((position + margin) / size))
    )


def _is_empty(elements: Column) -> Column:
    return elements.isNull() | (F.size(elements) == 0)
