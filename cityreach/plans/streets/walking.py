"""Walking distances: a straight leg to the nearest connected node, a street route, and a straight leg to the target."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when, xxhash64

from cityreach.domain.access import (
    GREEN_MAX_DISTANCE,
    STOP_MAX_DISTANCE,
    MAX_WALKING_DISTANCE,
    to_building_points,
    to_stop_points,
    to_stop_sites,
)
from cityreach.domain.features import FEATURE_KEY
from cityreach.domain.greenery import (
    get_building_centroids,
    deduplicate_green_spaces,
    find_entrance_nodes,
    with_edge_distance,
)
from cityreach.domain.network import StreetNetwork
from cityreach.operators.proximity import (
    SiteLayer,
    summarize_nearby,
    with_nearby_point_count,
)
from cityreach.operators.ranking import compute_running_totals
from cityreach.operators.routing import compute_shortest_distances
from cityreach.operators.skew import lookup_table
from cityreach.session import run_concurrently
from cityreach.sources.inputs import read_input, read_inputs
from cityreach.sources.scratch import materialize

STATION_MODES = ("train", "subway")
# A building within this many metres of a green space is treated as inside it.
_INSIDE_GREEN_TOLERANCE = 0.001


def walking_distance_to_stop(
    spark: SparkSession, data_dir: str, limit: float = STOP_MAX_DISTANCE
) -> DataFrame:
    """Return each building's shortest walking and straight-line distances to any stop, each null beyond ``limit``.

    A single multi-source search starts from all stops, so its cost does not grow with the number of stops.
    """
    buildings, stops = read_inputs(spark, data_dir, "buildings", "transport_stops")
    network = StreetNetwork.read(spark, data_dir)

    def compute_node_distances() -> DataFrame:
        return _distance_to_nearest_target(
            network, network.attach(to_stop_points(stops)).select("node", "leg"), limit
        )

    def snap_buildings() -> DataFrame:
        straight_distances = summarize_nearby(
            to_building_points(buildings),
            {"straight": SiteLayer(to_stop_sites(stops), limit)},
        )
        return network.attach(materialize(straight_distances))

    snapped_buildings, node_distances = run_concurrently(
        spark, snap_buildings, compute_node_distances
    )
    walks = _with_walk_distances(snapped_buildings, node_distances, limit)
    return walks.select(
        "building_id", "city_id", "node_id", "walk_distance", "straight_distance"
    )


def walking_distance_to_green(
    spark: SparkSession,
    data_dir: str,
    max_distance: float = GREEN_MAX_DISTANCE,
    entrance_radius: float = 50.0,
) -> DataFrame:
    """Return each mapped building's shortest walking and straight-line distances to a green space boundary.

    A space's entrances are the nodes within ``entrance_radius`` of it, falling back to its nearest node. The walking
    distance is null beyond ``max_distance``, and 0 for a building inside a green space.
    """
    features = read_input(spark, data_dir, "map_features")
    network, green_spaces, buildings = run_concurrently(
        spark,
        lambda: StreetNetwork.read(spark, data_dir),
        lambda: deduplicate_green_spaces(features),
        lambda: get_building_centroids(features),
    )
    snapped_buildings, node_distances = run_concurrently(
        spark,
        lambda: network.attach(
            materialize(with_edge_distance(buildings, green_spaces, GREEN_MAX_DISTANCE))
        ),
        lambda: _distance_to_nearest_target(
            network,
            find_entrance_nodes(network, green_spaces, entrance_radius),
            max_distance,
        ),
    )
    walk_distance = (
        when(col("edge_distance") <= _INSIDE_GREEN_TOLERANCE, 0.0)
        .otherwise(col("walk_distance"))
        .alias("walk_distance")
    )
    return _with_walk_distances(snapped_buildings, node_distances, max_distance).select(
        *FEATURE_KEY, "node_id", walk_distance, "edge_distance"
    )


def station_walksheds(
    spark: SparkSession, data_dir: str, limit: float = MAX_WALKING_DISTANCE
) -> DataFrame:
    """Total the nodes, buildings and footprint area within a walk of ``limit`` metres of each train and subway stop.

    ``buildings_in_circle`` counts buildings within the same straight-line distance, to show the effect of detours.
    """
    buildings, stops = read_inputs(spark, data_dir, "buildings", "transport_stops")
    network = StreetNetwork.read(spark, data_dir)
    points = to_building_points(buildings, "building_area")
    stations = stops.filter(col("transport_mode").isin(*STATION_MODES))
    snapped_stations, snapped_buildings, radius_counts = run_concurrently(
        spark,
        lambda: materialize(network.attach(to_stop_points(stations))),
        lambda: network.attach(points),
        lambda: with_nearby_point_count(
            to_stop_sites(stations), points, limit, "buildings_in_circle"
        ),
    )
    entrances = snapped_stations.selectExpr(
        "stop_id", "node AS source", "leg AS first_leg"
    )
    # Deduplicate origins: stations with the same node and leg have the same walkshed.
    origins = (
        entrances.filter("source IS NOT NULL").select("source", "first_leg").distinct()
    )
    walksheds = entrances.join(
        _compute_walksheds(network, origins, snapped_buildings, limit), origins.columns
    )
    metric_columns = (
        "nodes_reached",
        "buildings_reached",
        "area_reached",
        "buildings_in_circle",
    )
    return (
        radius_counts.join(walksheds, "stop_id", "left")
        .select("stop_id", "city_id", "transport_mode", *metric_columns)
        .fillna(0)
    )


def _distance_to_nearest_target(
    network: StreetNetwork, last_legs: DataFrame, limit: float
) -> DataFrame:
    """Return each ``start`` node's shortest ``onward`` distance to any target, given (node, leg to target) pairs."""
    seeds = last_legs.toDF("node", "distance").withColumn(
        "source", lit(0).cast("bigint")
    )
    return lookup_table(
        compute_shortest_distances(network.arcs, seeds, limit).selectExpr(
            "node AS start", "distance AS onward"
        )
    )


def _with_walk_distances(
    snapped_buildings: DataFrame, node_distances: DataFrame, limit: float
) -> DataFrame:
    """Return the snapped buildings with their ``node_id`` and ``walk_distance``."""
    # Salt null join keys so buildings without a node are not all shuffled to one task. They still match nothing.
    join_condition = (
        coalesce("node", xxhash64(*snapped_buildings.columns)) == col("start")
    ) & isnotnull("node")
    walk_distance = col("leg") + col("onward")
    walks = snapped_buildings.join(node_distances, join_condition, "left").withColumn(
        "walk_distance", when(walk_distance <= limit, walk_distance)
    )
    return walks.withColumnRenamed("node", "node_id")


def _compute_walksheds(
    network: StreetNetwork,
    origins: DataFrame,
    snapped_buildings: DataFrame,
    limit: float,
) -> DataFrame:
    """Compute walkshed totals for each origin, given as a ``source`` node and the ``first_leg`` distance to it.

    The remaining distance budget at each node is looked up in a running total of that node's buildings ordered by
    leg, which avoids joining origins to individual buildings.
    """
    routes = compute_shortest_distances(
        network.arcs,
        origins.selectExpr("source", "source AS node", "0D AS distance"),
        limit,
    )
    reached_nodes = (
        origins.join(routes, "source")
        .withColumn("leg", limit - (col("first_leg") + col("distance")))
        .filter("leg >= 0")
    )
    candidate_buildings = snapped_buildings.join(
        lookup_table(routes.select("node").distinct()), "node"
    )
    legs = candidate_buildings.selectExpr(
        "node", "leg", "1 AS doors", "building_area AS area"
    ).union(reached_nodes.selectExpr("node", "leg", "0", "0D"))
    running_totals = compute_running_totals(
        legs, "leg", {"doors": col("doors"), "area": col("area")}, {"node": ["node"]}
    )
    return (
        reached_nodes.join(running_totals, ["node", "leg"])
        .groupBy(*origins.columns)
        .agg(
            expr("count(*) AS nodes_reached"),
            expr("sum(node_doors_below + doors) AS buildings_reached"),
            expr("sum(node_area_below + area) AS area_reached"),
        )
    )
