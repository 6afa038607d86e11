"""Per-building transit access metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide

from cityreach.domain.access import (
    BUILDING_LOCATION_COLUMNS,
    STOP_NEARBY_RADIUS,
    STOP_MAX_DISTANCE,
    MAX_WALKING_DISTANCE,
    to_building_points,
    measure_access,
    get_served_buildings,
    to_stop_sites,
)
from cityreach.domain.features import MODES
from cityreach.operators.distance_sums import compute_distance_sums
from cityreach.operators.proximity import (
    SiteLayer,
    nearest_sites,
    sites_within,
    summarize_nearby,
    with_nearest_site_unbounded,
)
from cityreach.operators.ranking import compute_running_totals
from cityreach.operators.skew import join_figures
from cityreach.sources.inputs import read_inputs
from cityreach.sources.scratch import materialize


def transport_access(
    spark: SparkSession, data_dir: str, max_distance: float = STOP_MAX_DISTANCE
) -> DataFrame:
    """Return each building's distance to the nearest stop and the number of modes with a stop within 100 m.

    Buildings without a stop within ``max_distance`` are excluded, unless their city has no stops at all.
    """
    buildings, stops = read_inputs(spark, data_dir, "buildings", "transport_stops")
    return get_served_buildings(
        buildings.select(*BUILDING_LOCATION_COLUMNS), stops, max_distance
    ).drop("bldg_x", "bldg_y")


def stops_within_radius(
    spark: SparkSession, data_dir: str, radius: float = STOP_NEARBY_RADIUS
) -> DataFrame:
    """Return all (building, stop) pairs at most ``radius`` metres apart."""
    buildings, stops = read_inputs(spark, data_dir, "buildings", "transport_stops")
    pairs = sites_within(to_building_points(buildings), to_stop_sites(stops), radius)
    return pairs.select(
        "building_id", "stop_id", "city_id", "transport_mode", "distance"
    )


def stop_reach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each building's stops within 100, 600 and 5000 m, with the mode count and mean distance within 5000 m."""
    buildings, stops = read_inputs(spark, data_dir, "buildings", "transport_stops")
    radii = (STOP_NEARBY_RADIUS, MAX_WALKING_DISTANCE, STOP_MAX_DISTANCE)
    mode_indicators = {
        mode: (col("transport_mode") == mode).cast("int") for mode in MODES
    }
    return compute_distance_sums(
        to_building_points(buildings), to_stop_sites(stops), radii, mode_indicators
    ).select(
        "building_id",
        "city_id",
        *(
            col(f"within_{radius}").cast("bigint").alias(f"stops_{radius}")
            for radius in radii
        ),
        sum((col(mode) > 0).cast("bigint") for mode in MODES).alias(
            f"modes_{STOP_MAX_DISTANCE}"
        ),
        try_divide("total_distance", f"within_{STOP_MAX_DISTANCE}").alias(
            "avg_distance"
        ),
    )


def nearest_stops_ranked(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return each building's ``k`` nearest stops within 5000 m, ranked by distance and then by id."""
    buildings, stops = read_inputs(spark, data_dir, "buildings", "transport_stops")
    nearest = nearest_sites(
        to_building_points(buildings),
        to_stop_sites(stops),
        "stop_id",
        STOP_MAX_DISTANCE,
        k,
    )
    return nearest.selectExpr(
        "building_id",
        "rank AS stop_rank",
        "city_id",
        "stop_id",
        "transport_mode",
        "distance",
    )


def nearest_stop_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's distance to the nearest stop of each mode, or null beyond 5000 m."""
    buildings, stops = read_inputs(spark, data_dir, "buildings", "transport_stops")
    sites = to_stop_sites(stops)
    layers = {
        mode: SiteLayer(sites.filter(col("transport_mode") == mode), STOP_MAX_DISTANCE)
        for mode in MODES
    }
    nearest = summarize_nearby(to_building_points(buildings), layers)
    return nearest.select(
        "building_id", "city_id", *(f"{mode}_distance" for mode in MODES)
    )


def unserved_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buildings without a stop within 5000 m, with their nearest stop at any distance.

    The ``reason`` is "too_far", or "no_stops" if the city has no stops.
    """
    buildings, stops = read_inputs(spark, data_dir, "buildings", "transport_stops")
    unserved = measure_access(buildings.drop("year_built"), stops).filter(
        "nearest_distance IS NULL"
    )
    points = materialize(to_building_points(unserved, "building_area"))
    return with_nearest_site_unbounded(
        points, to_stop_sites(stops), "stop_id", first_reach=6 * STOP_MAX_DISTANCE
    ).selectExpr(
        "building_id",
        "city_id",
        "building_area",
        "IF(distance IS NULL, 'no_stops', 'too_far') AS reason",
        "stop_id",
        "distance",
    )


def building_access_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank buildings by distance to the nearest stop within 5000 m, per city and overall, and assign city quintiles.

    Ties share a rank and leave a gap after it, as with SQL ``RANK``.
    """
    buildings, stops = read_inputs(spark, data_dir, "buildings", "transport_stops")
    distances = materialize(
        measure_access(buildings.select(*BUILDING_LOCATION_COLUMNS), stops)
        .filter("nearest_distance IS NOT NULL")
        .select("building_id", "city_id", "nearest_distance")
    )
    ranks = compute_running_totals(
        distances,
        "nearest_distance",
        {"buildings": lit(1)},
        {"city": ["city_id"], "all": []},
    )
    return join_figures(
        distances, ranks, ["nearest_distance", "city_id"], "buildings"
    ).selectExpr(
        *distances.columns,
        "city_buildings_below + 1 AS city_rank",
        "all_buildings_below + 1 AS overall_rank",
        "int(5 * city_buildings_below DIV city_buildings + 1) AS city_quintile",
    )
