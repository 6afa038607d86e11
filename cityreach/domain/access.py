"""Building-level transit and green space accessibility.

Distances are Euclidean, in metres, and computed within each city. Distance thresholds are inclusive.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, bool_or, coalesce, col, expr, lit, when

from cityreach.domain.features import MODES
from cityreach.functions.years import whole_year
from cityreach.operators.grid import GridConfig
from cityreach.operators.proximity import SiteLayer, summarize_nearby
from cityreach.operators.skew import lookup_table
from cityreach.session import run_concurrently

# Maximum search distance for the nearest stop and green space, and the radius within which each counts as nearby.
STOP_MAX_DISTANCE = 5000
STOP_NEARBY_RADIUS = 100
GREEN_MAX_DISTANCE = 1000
GREEN_NEARBY_RADIUS = 500
# Maximum acceptable walking distance to a stop.
MAX_WALKING_DISTANCE = 600

BUILDING_LOCATION_COLUMNS = ["building_id", "city_id", "bldg_x", "bldg_y"]
ACCESS_COLUMNS = [
    "nearest_distance",
    "nearby_modes",
    "nearest_green_distance",
    "nearby_green_area",
]

_IS_SERVED = "nearest_distance IS NOT NULL OR has_stops IS NOT TRUE"
_IS_NEAR_GREEN = "nearest_green_distance IS NOT NULL OR has_green_spaces IS NOT TRUE"


def has_transit_nearby() -> Column:
    """Return true for building results with a stop within ``STOP_NEARBY_RADIUS``."""
    return col("nearby_modes") > 0


def has_green_nearby() -> Column:
    """Return true for building results with a positive green area within ``GREEN_NEARBY_RADIUS``."""
    return col("nearby_green_area") > 0


def to_building_points(buildings: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert buildings to spatial join points, keeping ``building_id``, ``city_id`` and ``extra_columns``."""
    return buildings.selectExpr(
        "building_id", "city_id", "bldg_x AS x", "bldg_y AS y", *extra_columns
    )


def to_stop_points(stops: DataFrame) -> DataFrame:
    """Convert stops to spatial join points."""
    return stops.withColumnsRenamed({"stop_x": "x", "stop_y": "y"})


def to_stop_sites(stops: DataFrame) -> DataFrame:
    """Convert stops to spatial join sites."""
    return stops.withColumnsRenamed({"stop_x": "site_x", "stop_y": "site_y"})


def to_green_sites(green_spaces: DataFrame) -> DataFrame:
    """Convert green space centroids to spatial join sites."""
    return green_spaces.withColumnsRenamed({"green_x": "site_x", "green_y": "site_y"})


def measure_access(
    buildings: DataFrame,
    stops: DataFrame | None = None,
    green_spaces: DataFrame | None = None,
    *,
    stop_reach: float = STOP_MAX_DISTANCE,
    green_reach: float = GREEN_MAX_DISTANCE,
    keys: Sequence[str] = ("city_id",),
) -> DataFrame:
    """Add the ``ACCESS_COLUMNS`` for the provided sources to every building in a single pass.

    ``nearest_distance`` and ``nearest_green_distance`` are null if nothing is within the search distance.
    ``nearby_modes`` and ``nearby_green_area`` are 0 if nothing is within the nearby radius.
    """
    layers, access_exprs = {}, []
    if stops is not None:
        mode_bit = coalesce(
            *(
                when(col("transport_mode") == mode, 1 << i)
                for i, mode in enumerate(MODES)
            )
        )
        layers["nearest"] = SiteLayer(
            to_stop_sites(stops),
            stop_reach,
            STOP_NEARBY_RADIUS,
            {"modes": mode_bit},
            combine=bit_or,
        )
        access_exprs += [
            "nearest_distance",
            "coalesce(bit_count(modes), 0L) AS nearby_modes",
        ]
    if green_spaces is not None:
        area = {"green_area": col("green_area")}
        layers["nearest_green"] = SiteLayer(
            to_green_sites(green_spaces), green_reach, GREEN_NEARBY_RADIUS, area
        )
        access_exprs += [
            "nearest_green_distance",
            "coalesce(green_area, 0D) AS nearby_green_area",
        ]
    building_access = summarize_nearby(
        buildings.withColumnsRenamed({"bldg_x": "x", "bldg_y": "y"}),
        layers,
        GridConfig(keys=keys),
    )
    return building_access.withColumnsRenamed(
        {"x": "bldg_x", "y": "bldg_y"}
    ).selectExpr(*buildings.columns, *access_exprs)


def get_served_buildings(
    buildings: DataFrame,
    stops: DataFrame,
    max_distance: float = STOP_MAX_DISTANCE,
    keys: Sequence[str] = ("city_id",),
) -> DataFrame:
    """Return the buildings included in the analysis, with ``nearest_distance`` and ``nearby_modes``.

    A building is included if it has a stop within ``max_distance`` or if its city has no stops.
    """
    building_access = _measure_access_with_source_flags(
        buildings, {"stops": stops}, keys, stop_reach=max_distance
    )
    return building_access.filter(_IS_SERVED).drop("has_stops")


def get_buildings_near_green(
    buildings: DataFrame,
    green_spaces: DataFrame,
    max_distance: float = GREEN_MAX_DISTANCE,
) -> DataFrame:
    """Return buildings within ``max_distance`` of a green space or in a city with none, with both green columns."""
    building_access = _measure_access_with_source_flags(
        buildings, {"green_spaces": green_spaces}, ["city_id"], green_reach=max_distance
    )
    return building_access.filter(_IS_NEAR_GREEN).drop("has_green_spaces")


def compute_served_building_access(
    buildings: DataFrame, stops: DataFrame, green_spaces: DataFrame
) -> DataFrame:
    """Return the output of ``compute_building_access`` filtered to served buildings."""
    return (
        compute_building_access(buildings, stops, green_spaces)
        .filter("is_served")
        .drop("is_served")
    )


def compute_building_access(
    buildings: DataFrame, stops: DataFrame, green_spaces: DataFrame
) -> DataFrame:
    """Add all ``ACCESS_COLUMNS`` and ``is_served`` to every building, and convert ``year_built`` to a nullable integer.

    Both green columns are null if the building's city has green spaces but none within ``GREEN_MAX_DISTANCE``.
    """
    sources = {"stops": stops, "green_spaces": green_spaces}
    return (
        _measure_access_with_source_flags(
            buildings.withColumn("year_built", whole_year()), sources, ["city_id"]
        )
        .withColumn("is_served", expr(_IS_SERVED))
        .withColumn(
            "nearby_green_area", when(expr(_IS_NEAR_GREEN), col("nearby_green_area"))
        )
        .drop("has_stops", "has_green_spaces")
    )


def _measure_access_with_source_flags(
    buildings: DataFrame,
    sources: dict[str, DataFrame],
    keys: Sequence[str],
    **max_distances: float,
) -> DataFrame:
    """Run ``measure_access`` and add ``has_<source>`` flags, true if the source has rows for the building's city."""
    source_keys = reduce(
        DataFrame.union,
        (df.select(*keys, lit(name).alias("source")) for name, df in sources.items()),
    )
    source_flags = source_keys.groupBy(*keys).agg(
        *(bool_or(col("source") == name).alias(f"has_{name}") for name in sources)
    )
    building_access, source_flags = run_concurrently(
        buildings.sparkSession,
        partial(measure_access, buildings, **sources, **max_distances, keys=keys),
        partial(lookup_table, source_flags),
    )
    return building_access.join(source_flags, list(keys), "left").selectExpr(
        *building_access.columns, *source_flags.columns[len(keys) :]
    )
