"""Coordinate transforms for Lambert-93 (EPSG:2154) and Web Mercator.

The conic formulas follow Snyder, "Map Projections: A Working Manual" (1987), chapter 15.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan,
    atan2,
    atanh,
    col,
    cos,
    degrees,
    exp,
    floor,
    greatest,
    hypot,
    least,
    lit,
    ln,
    radians,
    sin,
    sqrt,
    struct,
    tan,
    transform,
    try_divide,
)

from cityreach.functions.reuse import built_once

# EPSG:2154 parameters: the GRS80 ellipsoid, two standard parallels, the origin, and the false easting and northing.
SEMI_MAJOR_AXIS = 6378137.0
FLATTENING = 1 / 298.257222101
STANDARD_PARALLELS = (44.0, 49.0)
ORIGIN_LAT, ORIGIN_LON = 46.5, 3.0
FALSE_EASTING = 700000.0
FALSE_NORTHING = 6600000.0

_ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))


def _parallel_radius(lat: float) -> float:
    phi = math.radians(lat)
    return (
        SEMI_MAJOR_AXIS
        * math.cos(phi)
        / math.sqrt(1 - (_ECCENTRICITY * math.sin(phi)) ** 2)
    )


def _isometric_latitude(lat: float) -> float:
    sin_lat = math.sin(math.radians(lat))
    return math.atanh(sin_lat) - _ECCENTRICITY * math.atanh(_ECCENTRICITY * sin_lat)


_SOUTH, _NORTH = STANDARD_PARALLELS
_CONE_CONSTANT = math.log(_parallel_radius(_SOUTH) / _parallel_radius(_NORTH)) / (
    _isometric_latitude(_NORTH) - _isometric_latitude(_SOUTH)
)
_EQUATOR_RADIUS = (
    _parallel_radius(_SOUTH)
    / _CONE_CONSTANT
    * math.exp(_CONE_CONSTANT * _isometric_latitude(_SOUTH))
)
_POLE_Y = FALSE_NORTHING + _EQUATOR_RADIUS * math.exp(
    -_CONE_CONSTANT * _isometric_latitude(ORIGIN_LAT)
)

# Sine series from conformal to geodetic latitude in the third flattening (Karney, "On auxiliary latitudes", 2023).
_THIRD_FLATTENING = FLATTENING / (2 - FLATTENING)
_LATITUDE_SERIES = (
    2 * _THIRD_FLATTENING
    - 2 / 3 * _THIRD_FLATTENING**2
    - 2 * _THIRD_FLATTENING**3
    + 116 / 45 * _THIRD_FLATTENING**4
    + 26 / 45 * _THIRD_FLATTENING**5,
    7 / 3 * _THIRD_FLATTENING**2
    - 8 / 5 * _THIRD_FLATTENING**3
    - 227 / 45 * _THIRD_FLATTENING**4
    + 2704 / 315 * _THIRD_FLATTENING**5,
    56 / 15 * _THIRD_FLATTENING**3
    - 136 / 35 * _THIRD_FLATTENING**4
    - 1262 / 105 * _THIRD_FLATTENING**5,
    4279 / 630 * _THIRD_FLATTENING**4 - 332 / 35 * _THIRD_FLATTENING**5,
    4174 / 315 * _THIRD_FLATTENING**5,
)


@built_once
def project_point(lon: str, lat: str) -> tuple[Column, Column]:
    """Project a point in degrees to easting ``x`` and northing ``y`` in metres."""
    return _polar_to_cartesian(_polar_radius(col(lat)), _polar_angle(col(lon)))


@built_once
def project_line(vertices: str) -> Column:
    """Project an array of ``(lon, lat)`` vertices to ``(x, y)``."""
    return _project_vertices(col(vertices))


@built_once
def project_shapes(geometry: str = "geometry") -> Column:
    """Project the ``(lon, lat)`` vertices in every ring of every shape to ``(x, y)``."""
    return transform(geometry, lambda shape: transform(shape, _project_vertices))


@built_once
def unproject_point(x: str, y: str) -> tuple[Column, Column]:
    """Convert a projected point back to ``lon`` and ``lat`` in degrees."""
    east_offset = col(x) - FALSE_EASTING
    south_offset = _POLE_Y - col(y)
    lon = ORIGIN_LON + degrees(atan2(east_offset, south_offset)) / _CONE_CONSTANT
    conformal_lat = math.pi / 2 - 2 * atan(
        F.pow(hypot(east_offset, south_offset) / _EQUATOR_RADIUS, 1 / _CONE_CONSTANT)
    )
    correction = sum(
        coeff * sin(2 * order * conformal_lat)
        for order, coeff in enumerate(_LATITUDE_SERIES, 1)
    )
    return lon.alias("lon"), degrees(conformal_lat + correction).alias("lat")


def scale_factor(lat: str) -> Column:
    """Return the ratio of projected to true length at a latitude, which is 1 on the standard parallels."""
    phi = radians(lat)
    true_radius = (
        SEMI_MAJOR_AXIS * cos(phi) / sqrt(1 - F.pow(_ECCENTRICITY * sin(phi), 2))
    )
    return try_divide(_CONE_CONSTANT * _polar_radius(col(lat)), true_radius)


def to_web_mercator_pixel(lon: Column, lat: Column, size: int) -> tuple[Column, Column]:
    """Return a point's column and row on a Web Mercator (spherical) grid that is ``size`` pixels or tiles wide.

    Out-of-bounds points, such as the polar caps, are clamped to the edge of the grid.
    """

    def to_pixel_index(fraction: Column) -> Column:
        return least(lit(size - 1), greatest(lit(0), floor(size * fraction)))

    northing = ln(tan(math.pi / 4 + radians(greatest(lat, lit(-89.0))) / 2))
    return to_pixel_index((lon + 180) / 360), to_pixel_index(
        (1 - northing / math.pi) / 2
    )


def _project_vertices(vertices: Column) -> Column:
    # Lambdas get no common subexpression elimination, so compute the expensive radius in a separate transform.
    polar = transform(
        vertices,
        lambda v: struct(
            _polar_radius(v.lat).alias("radius"), _polar_angle(v.lon).alias("angle")
        ),
    )
    return transform(polar, lambda p: struct(*_polar_to_cartesian(p.radius, p.angle)))


def _polar_radius(lat: Column) -> Column:
    neg_isometric_lat = ln(tan(radians(45 - lat / 2))) + _ECCENTRICITY * atanh(
        _ECCENTRICITY * sin(radians(lat))
    )
    return _EQUATOR_RADIUS * exp(_CONE_CONSTANT * neg_isometric_lat)


def _polar_angle(lon: Column) -> Column:
    return _CONE_CONSTANT * radians(lon - ORIGIN_LON)


def _polar_to_cartesian(radius: Column, angle: Column) -> tuple[Column, Column]:
    return (FALSE_EASTING + radius * sin(angle)).alias("x"), (
        _POLE_Y - radius * cos(angle)
    ).alias("y")
