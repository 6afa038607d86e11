"""Street network jobs: street area, nearest street per building, connected components and centrality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, when

from cityreach.domain.access import to_building_points
from cityreach.domain.features import measure_streets, explode_street_segments
from cityreach.domain.network import (
    STREET_GRID,
    STREET_MAX_DISTANCE,
    STRIP_ORDER,
    StreetNetwork,
    with_strips,
)
from cityreach.operators.centrality import compute_local_centrality
from cityreach.operators.components import with_connected_components
from cityreach.operators.proximity import with_nearest_site
from cityreach.operators.ranking import first_row_per_group
from cityreach.operators.search import to_segment_sites
from cityreach.operators.skew import join_figures, lookup_table
from cityreach.sources.inputs import read_input, read_inputs
from cityreach.sources.scratch import materialize

# Edges whose distances differ by at most this many metres are treated as tied.
_DISTANCE_TOLERANCE = 0.001


def street_area_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate street length and area by city and road class, including the area estimated from the default width."""
    area = col("street_length") * col("street_width")
    has_default_width = col("stated_width").isNull()
    return (
        measure_streets(read_input(spark, data_dir, "street_edges"))
        .groupBy("city_id", coalesce("highway", lit("unknown")).alias("road_class"))
        .agg(
            count("*").alias("edge_count"),
            count_if(has_default_width).alias("default_width_edges"),
            F.sum("street_length").alias("total_length"),
            F.sum(area).alias("street_area"),
            F.sum(when(has_default_width, area)).alias("default_width_area"),
        )
        .fillna(0)
    )


def nearest_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's nearest street edge by point-to-segment distance, or nulls if none is within 1000 m.

    Ties, such as between the two directions of a street, are broken by the smallest edge id.
    """
    buildings, edges = read_inputs(spark, data_dir, "buildings", "street_edges")
    sites = to_segment_sites(
        explode_street_segments(edges), "city_id", "edge_id", "highway"
    )
    nearest = with_nearest_site(
        to_building_points(buildings),
        sites,
        "edge_id",
        STREET_MAX_DISTANCE,
        _DISTANCE_TOLERANCE,
        STREET_GRID,
    )
    return nearest.selectExpr(
        "building_id", "city_id", "edge_id", "highway", "distance AS street_distance"
    )


def street_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each street node with its connected component and flag whether that is the city's largest.

    A component is identified by its smallest node id, which also breaks ties for the largest.
    """
    network = StreetNetwork.read(spark, data_dir)
    links = with_strips(network.arcs.filter("tail < head")).withColumnsRenamed(
        {"tail": "a", "head": "b"}
    )
    members = with_connected_components(
        network.nodes.select("node_id", "city_id"), "node_id", links, STRIP_ORDER
    )
    components = materialize(
        members.groupBy("component", "city_id").agg(
            F.min("node_id").alias("component_id"), count("*").alias("component_size")
        )
    )
    largest = first_row_per_group(
        components, ["city_id"], [desc("component_size"), "component_id"]
    )
    return (
        join_figures(members, components, ["component", "city_id"], "component_size")
        .join(
            lookup_table(largest.selectExpr("city_id", "component AS largest")),
            "city_id",
        )
        .selectExpr(
            "node_id",
            "city_id",
            "component_id",
            "component_size",
            "component = largest AS in_largest",
        )
    )


def street_betweenness(
    spark: SparkSession, data_dir: str, limit: float = 1000.0
) -> DataFrame:
    """Compute each node's reachable node count, mean route length and betweenness within ``limit`` metres.

    Betweenness sums, over all pairs of other nodes within the limit, the fraction of shortest paths through the node.
    """
    network = StreetNetwork.read(spark, data_dir)
    centrality = compute_local_centrality(network.arcs, limit).withColumnRenamed(
        "node", "node_id"
    )
    return network.nodes.join(centrality, "node_id", "left").selectExpr(
        "node_id",
        "city_id",
        "coalesce(reach, 0) AS reach",
        "try_divide(total_length, reach) AS avg_route_length",
        "coalesce(betweenness, 0) AS betweenness",
    )
