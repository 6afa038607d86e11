"""Distances to green space geometries, measured to the nearest edge, or 0 for points inside a polygon."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence, size

from cityreach.domain.features import FEATURE_KEY, project_layer_features
from cityreach.domain.network import STREET_GRID, STREET_MAX_DISTANCE, StreetNetwork
from cityreach.functions.geometry import distance, is_polygon, segment_distance
from cityreach.operators.containment import points_in_polygons
from cityreach.operators.proximity import SiteLayer, sites_within, summarize_nearby
from cityreach.operators.ranking import first_row_per_group
from cityreach.operators.search import DISTANCE_TOLERANCE, to_segment_sites
from cityreach.operators.shapes import explode_rings, explode_segments, measure_shapes
from cityreach.operators.skew import lookup_table
from cityreach.session import run_concurrently
from cityreach.sources.scratch import materialize

_GREEN_SPACE_KEY = ["city_id", "green_id"]
# Maximum spacing in metres between the probe points sampled along an edge for the nearest-node search.
_PROBE_SPACING = 50.0


def deduplicate_green_spaces(features: DataFrame) -> DataFrame:
    """Deduplicate green spaces by city and geometry. ``listings`` counts each geometry's (feature, rule) matches."""
    return materialize(
        project_layer_features(features, "green")
        .select(*FEATURE_KEY, "rules", "geom_type", "shapes")
        .dropDuplicates(FEATURE_KEY)
        .groupBy("city_id", "geom_type", "shapes")
        .agg(
            F.min("feature_id").alias("green_id"),
            F.sum(size("rules")).alias("listings"),
        )
    )


def get_building_centroids(features: DataFrame) -> DataFrame:
    """Return one row per building feature with its centroid ``x``, ``y``."""
    footprints = project_layer_features(features, "building").select(
        *FEATURE_KEY, "geom_type", "shapes"
    )
    return materialize(measure_shapes(footprints).select(*FEATURE_KEY, "x", "y"))


def with_edge_distance(
    points: DataFrame, green_spaces: DataFrame, max_distance: float
) -> DataFrame:
    """Return distinct ``x``, ``y`` points with the nearest space's ``edge_distance``, null beyond ``max_distance``."""
    edge_layer = SiteLayer(
        to_segment_sites(explode_segments(explode_rings(green_spaces)), "city_id"),
        max_distance,
    )
    edge_distances, contained_points = run_concurrently(
        points.sparkSession,
        lambda: summarize_nearby(points, {"edge": edge_layer}),
        lambda: _find_points_in_spaces(points, green_spaces),
    )
    return (
        edge_distances.select(*points.columns, "edge_distance")
        .union(contained_points.select(*points.columns, lit(0.0)))
        .groupBy(*points.columns)
        .agg(F.min("edge_distance").alias("edge_distance"))
    )


def find_entrance_nodes(
    network: StreetNetwork, green_spaces: DataFrame, radius: float
) -> DataFrame:
    """Return each entrance ``node`` with its ``distance`` to the green space.

    Entrances are the connected nodes within ``radius`` of a space, falling back to the nearest node within
    ``STREET_MAX_DISTANCE``. The nearest node is an entrance in both cases, so the nearest-node search runs for
    every space that contains no node.
    """
    nodes = materialize(
        network.arcs.selectExpr("city_id", "tail AS node", "x", "y").distinct()
    )

    def find_fallback_entrances() -> DataFrame:
        spaces_with_nodes = lookup_table(
            _find_points_in_spaces(nodes, green_spaces)
            .select(*_GREEN_SPACE_KEY)
            .distinct()
        )
        return _find_nearest_nodes(
            nodes, green_spaces.join(spaces_with_nodes, _GREEN_SPACE_KEY, "left_anti")
        )

    node_distances, fallback_entrances = run_concurrently(
        green_spaces.sparkSession,
        lambda: with_edge_distance(nodes, green_spaces, radius),
        find_fallback_entrances,
    )
    return fallback_entrances.select("node", "distance").union(
        node_distances.select("node", "edge_distance").dropna()
    )


def _find_points_in_spaces(points: DataFrame, green_spaces: DataFrame) -> DataFrame:
    return points_in_polygons(
        points, green_spaces.filter(is_polygon()).select(*_GREEN_SPACE_KEY, "shapes")
    )


def _find_nearest_nodes(nodes: DataFrame, green_spaces: DataFrame) -> DataFrame:
    """Find the node nearest to each space's edges within ``STREET_MAX_DISTANCE``, breaking ties by lowest id.

    Probe points are sampled along the edges, and the minimum probe-to-node distance gives an upper bound. Any
    closer node must be within that bound plus half the spacing of some probe, which leaves few candidate pairs
    for the exact distance calculation.
    """
    probe_count = floor(distance("ax", "ay", "bx", "by") / _PROBE_SPACING) + 1
    probes = (
        explode_segments(explode_rings(green_spaces))
        .select(*_GREEN_SPACE_KEY, "ax", "ay", "bx", "by", probe_count.alias("count"))
        .withColumn("n", explode(sequence(lit(1), "count")))
        .selectExpr(
            "*",
            "ax + (bx - ax) * (n - 0.5D) / count AS x",
            "ay + (by - ay) * (n - 0.5D) / count AS y",
        )
        .drop("count", "n")
    )
    deduplicated_nodes = first_row_per_group(nodes, ["x", "y", "city_id"], ["node"])
    site_renames = {"x": "site_x", "y": "site_y"}
    margin = _PROBE_SPACING / 2 + DISTANCE_TOLERANCE
    layers = {
        "probe": SiteLayer(
            deduplicated_nodes.withColumnsRenamed(site_renames),
            STREET_MAX_DISTANCE + margin,
        )
    }
    probe_distances = materialize(
        summarize_nearby(probes, layers, STREET_GRID).filter(
            "probe_distance IS NOT NULL"
        )
    )
    upper_bounds = lookup_table(
        probe_distances.groupBy(*_GREEN_SPACE_KEY).agg(
            (F.min("probe_distance") + margin).alias("bound")
        )
    )
    candidate_probes = (
        probe_distances.join(upper_bounds, _GREEN_SPACE_KEY)
        .filter("probe_distance <= bound")
        .withColumnsRenamed(site_renames)
    )
    candidate_pairs = sites_within(
        deduplicated_nodes, candidate_probes, col("bound"), STREET_GRID
    ).withColumn("distance", segment_distance())
    return first_row_per_group(
        candidate_pairs.filter(col("distance") <= STREET_MAX_DISTANCE),
        _GREEN_SPACE_KEY,
        ["distance", "node"],
    )
