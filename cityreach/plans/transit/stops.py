"""Transit stop metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_set,
    count,
    count_if,
    expr,
    sort_array,
)

from cityreach.domain.access import (
    STOP_NEARBY_RADIUS,
    STOP_MAX_DISTANCE,
    to_building_points,
    to_stop_points,
    to_stop_sites,
)
from cityreach.domain.features import locate_features, extract_stops
from cityreach.domain.metrics import count_stops_by_mode
from cityreach.operators.clustering import cluster_single_linkage
from cityreach.operators.grid import GridConfig
from cityreach.operators.proximity import SiteLayer, nearest_sites, summarize_nearby
from cityreach.operators.skew import join_figures
from cityreach.session import run_concurrently
from cityreach.sources.inputs import read_input, read_inputs
from cityreach.sources.scratch import materialize

HUB_GAP = 100


def mode_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each city's stops by mode."""
    return count_stops_by_mode(read_input(spark, data_dir, "transport_stops"))


def stop_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign buildings to their nearest stop within 5000 m and aggregate count, footprint and distances per stop.

    Ties are broken by the smallest stop id, so no building is counted twice.
    """
    buildings, stops = read_inputs(spark, data_dir, "buildings", "transport_stops")
    catchments = (
        nearest_sites(
            to_building_points(buildings, "building_area"),
            to_stop_sites(stops),
            "stop_id",
            STOP_MAX_DISTANCE,
            k=1,
        )
        .groupBy("stop_id")
        .agg(
            count("*").alias("building_count"),
            F.sum("building_area").alias("served_area"),
            avg("distance").alias("avg_distance"),
            F.max("distance").alias("max_distance"),
        )
    )
    return (
        stops.drop("stop_x", "stop_y")
        .join(catchments, "stop_id", "left")
        .fillna(0, ["building_count", "served_area"])
    )


def stop_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact on buildings of closing each stop individually.

    Counts the buildings left with no stop within 100 m (``lose_nearby``), no stop of that mode within 100 m
    (``lose_mode``) and no stop within 5000 m (``stranded``), and sums the added distance for those still served.
    All metrics derive from each building's two nearest stops, so no closure has to be simulated.
    """
    buildings, stops = read_inputs(spark, data_dir, "buildings", "transport_stops")
    find_nearest_two = partial(
        nearest_sites,
        to_building_points(buildings),
        to_stop_sites(stops),
        "stop_id",
        k=2,
    )
    nearest_overall, nearest_by_mode = run_concurrently(
        spark,
        partial(find_nearest_two, STOP_MAX_DISTANCE),
        partial(find_nearest_two, STOP_NEARBY_RADIUS, per=["transport_mode"]),
    )
    current_distance = col("distance")
    next_distance = col("next_distance")
    closure_impact = (
        nearest_overall.filter("rank = 1")
        .groupBy("stop_id")
        .agg(
            (
                count_if(current_distance <= STOP_NEARBY_RADIUS)
                - count_if(next_distance <= STOP_NEARBY_RADIUS)
            ).alias("lose_nearby"),
            count_if(next_distance.isNull()).alias("stranded"),
            F.sum(next_distance - current_distance).alias("added_distance"),
        )
    )
    without_mode_fallback = nearest_by_mode.filter("rank = 1 AND next_distance IS NULL")
    return (
        stops.join(closure_impact, "stop_id", "left")
        .join(
            without_mode_fallback.groupBy("stop_id").agg(count("*").alias("lose_mode")),
            "stop_id",
            "left",
        )
        .select(
            "stop_id",
            "city_id",
            "lose_nearby",
            "lose_mode",
            "stranded",
            "added_distance",
        )
        .fillna(0)
    )


def transit_hubs(spark: SparkSession, data_dir: str, gap: float = HUB_GAP) -> DataFrame:
    """Assign each stop to a hub by single-linkage clustering within ``gap`` metres, with the hub's modes and centroid.

    A hub is identified by its smallest stop id. A hub with several modes is an interchange.
    """
    members = cluster_single_linkage(
        to_stop_points(read_input(spark, data_dir, "transport_stops")), gap
    )
    hubs = members.groupBy("component").agg(
        F.min("stop_id").alias("hub_id"),
        count("*").alias("hub_stops"),
        array_join(sort_array(collect_set("transport_mode")), ",").alias("hub_modes"),
        avg("x").alias("hub_x"),
        avg("y").alias("hub_y"),
    )
    members = members.select("stop_id", "city_id", "component")
    return join_figures(members, hubs, ["component"], "hub_stops").drop("component")


def stop_source_agreement(
    spark: SparkSession, data_dir: str, tolerance: float = STOP_NEARBY_RADIUS
) -> DataFrame:
    """Reconcile the stops in the map features with the stop table, and report their agreement by city and mode.

    A stop is confirmed if the other source has one of the same mode within ``tolerance`` metres. Where agreement is
    low, results from the raw map and from the flat tables should not be compared.
    """
    features, listed_stops = read_inputs(
        spark, data_dir, "map_features", "transport_stops"
    )
    mapped_stops = extract_stops(locate_features(features, "stop")).withColumn(
        "stop_id", col("feature_id").cast("string")
    )
    stops = materialize(
        mapped_stops.selectExpr(*listed_stops.columns, "true AS is_mapped").union(
            listed_stops.selectExpr("*", "false AS is_mapped")
        )
    )
    other_source_layer = SiteLayer(
        to_stop_sites(stops).withColumn("is_mapped", ~col("is_mapped")), tolerance
    )
    grid = GridConfig(keys=("city_id", "transport_mode", "is_mapped"))
    return (
        summarize_nearby(to_stop_points(stops), {"other": other_source_layer}, grid)
        .groupBy("city_id", "transport_mode")
        .agg(
            expr("count_if(is_mapped) AS mapped_stops"),
            expr(
                "count_if(is_mapped AND other_distance IS NOT NULL) AS mapped_confirmed"
            ),
            expr("count_if(NOT is_mapped) AS listed_stops"),
            expr(
                "count_if(NOT is_mapped AND other_distance IS NOT NULL) AS listed_confirmed"
            ),
            expr("100D * count(other_distance) / count(*) AS agreement_pct"),
        )
    )
