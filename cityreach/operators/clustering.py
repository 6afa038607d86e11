"""Distance-based clustering of points (``x``, ``y``) within each city.

Single linkage and DBSCAN both use patches: grid cells small enough that any two points in one are within the distance
threshold (Gunawan, "A faster algorithm for DBSCAN", 2013). The patches are the nodes of a graph. Neighbour pairs are
enumerated only if at least one point is in a sparse patch, which bounds the pairs per point even in very dense areas.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, monotonically_increasing_id

from cityreach.functions.geometry import cell_of, cells_near
from cityreach.operators.components import with_connected_components
from cityreach.operators.grid import GridConfig
from cityreach.operators.proximity import SiteLayer, close_pairs, summarize_nearby
from cityreach.operators.ranking import first_row_per_group
from cityreach.operators.search import DISTANCE_TOLERANCE
from cityreach.operators.skew import broadcast_if_small, lookup_table
from cityreach.sources.scratch import materialize, materialize_with

_PATCH_KEY = ["city_id", "patch_x", "patch_y"]
# Patch side length as a fraction of the distance threshold; just below 1 / sqrt(2).
_PATCH_SIDE_RATIO = 0.7
# A patch with more points than this is considered dense.
_DENSE_PATCH_THRESHOLD = 64


def cluster_single_linkage(
    points: DataFrame, distance: float, dense_threshold: int = _DENSE_PATCH_THRESHOLD
) -> DataFrame:
    """Add ``component``, a cluster id shared by points connected through hops of at most ``distance``."""
    assigned_points, num_dense_patches = _assign_patches(
        points, distance, dense_threshold
    )
    edges = _link_patches(assigned_points, distance, dense_threshold, num_dense_patches)
    return with_connected_components(
        assigned_points, "patch", edges, _PATCH_KEY
    ).select(*points.columns, "component")


def cluster_dbscan(
    points: DataFrame,
    id_column: str,
    distance: float,
    min_points: int,
    dense_threshold: int = _DENSE_PATCH_THRESHOLD,
) -> DataFrame:
    """Run DBSCAN and return each point's id, city, ``role`` and cluster id (``component``).

    A "core" point has at least ``min_points`` points within ``distance``, including itself. Core points within that
    distance of each other share a cluster. A "border" point is assigned to its nearest core point in range, with ties
    broken by the smaller id. All other points are noise, labelled "scattered", and have a null ``component``.
    """
    assigned_points, num_dense_patches = _assign_patches(
        points, distance, dense_threshold
    )
    # All points in a patch with at least min_points points are core points, so they need no neighbour count.
    unclassified = assigned_points.filter(col("patch_points") < min_points).selectExpr(
        f"{id_column} AS site_id", "city_id", "x AS site_x", "y AS site_y"
    )
    neighbour_counts = (
        _find_neighbours(assigned_points, unclassified, distance)
        .groupBy(*unclassified.columns)
        .count()
    )
    non_cores, metrics = materialize_with(
        neighbour_counts.filter(col("count") < min_points), rows=count("*")
    )
    non_core_ids = broadcast_if_small(
        non_cores.select(col("site_id").alias(id_column)), metrics["rows"]
    )
    cores = materialize(assigned_points.join(non_core_ids, id_column, "left_anti"))

    borders = materialize(
        first_row_per_group(
            _find_neighbours(cores, non_cores, distance),
            ["site_id"],
            ["distance", id_column],
        )
    )
    members = cores.selectExpr(id_column, "city_id", "'core' AS role", "patch").union(
        borders.selectExpr("site_id", "city_id", "'border'", "patch")
    )
    noise = non_cores.join(borders, "site_id", "left_anti").selectExpr(
        "site_id", "city_id", "'scattered'", "NULL"
    )
    edges = _link_patches(cores, distance, dense_threshold, num_dense_patches)
    return (
        with_connected_components(members, "patch", edges, _PATCH_KEY)
        .drop("patch")
        .union(noise)
    )


def cluster_adjacent_cells(cells: DataFrame) -> DataFrame:
    """Add ``component``, a cluster id shared by a city's 8-connected cells (``cell_x``, ``cell_y``)."""
    cell_key = ["city_id", "cell_x", "cell_y"]
    cells = materialize(cells.withColumn("node", monotonically_increasing_id()))
    # Adjacency is symmetric, so checking four of the eight neighbours is enough.
    neighbours = cells.selectExpr(
        "*", "stack(4, 0, 1, 1, -1, 1, 0, 1, 1) AS (dx, dy)"
    ).selectExpr(
        "city_id", "cell_x + dx AS cell_x", "cell_y + dy AS cell_y", "node AS b"
    )
    edges = cells.selectExpr(*cell_key, "node AS a").join(neighbours, cell_key)
    return with_connected_components(cells, "node", edges, cell_key).drop("node")


def _find_neighbours(
    points: DataFrame, sparse_sites: DataFrame, distance: float
) -> DataFrame:
    # There can be as many sites as points, so use large cells to reduce site replication.
    return close_pairs(points, sparse_sites, distance, cell_size=2 * distance)


def _assign_patches(
    points: DataFrame, distance: float, dense_threshold: int
) -> tuple[DataFrame, int]:
    """Return the points with their ``patch`` id and its ``patch_points`` count, and the number of dense patches."""
    patch_size = distance * _PATCH_SIDE_RATIO
    keyed_points = points.withColumns(
        {"patch_x": cell_of("x", patch_size), "patch_y": cell_of("y", patch_size)}
    )
    patches, metrics = materialize_with(
        keyed_points.groupBy(*_PATCH_KEY)
        .agg(count("*").alias("patch_points"))
        .withColumn("patch", monotonically_increasing_id()),
        rows=count("*"),
        crowded=count_if(col("patch_points") > dense_threshold),
    )
    return (
        materialize(
            keyed_points.join(
                broadcast_if_small(patches, metrics["rows"]), _PATCH_KEY[::-1]
            )
        ),
        metrics["crowded"],
    )


def _link_patches(
    points: DataFrame, distance: float, dense_threshold: int, num_dense_patches: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between patches with a pair of points within ``distance``, plus one patch's key."""
    is_dense = col("patch_points") > dense_threshold
    sparse_sites = points.filter(~is_dense).selectExpr(
        "city_id", "x AS site_x", "y AS site_y", "patch AS b"
    )
    # Pairs of sparse patches match in both directions, so keep only one.
    edges = _find_neighbours(points, sparse_sites, distance).filter(
        is_dense | (col("patch") < col("b"))
    )
    edges = edges.selectExpr("patch AS a", "b", *_PATCH_KEY)
    if num_dense_patches > 1:
        edges = edges.unionByName(
            _link_dense_patches(points.filter(is_dense), distance)
        )
    return edges.distinct()


def _link_dense_patches(dense_points: DataFrame, distance: float) -> DataFrame:
    """Return edges between dense patches by searching for each point's nearest neighbour in each nearby patch."""
    patch_size = distance * _PATCH_SIDE_RATIO
    margin = distance + DISTANCE_TOLERANCE
    locations = materialize(
        dense_points.select(*_PATCH_KEY, "patch", "x", "y").distinct()
    )
    patches = lookup_table(locations.selectExpr(*_PATCH_KEY, "patch AS b").distinct())
    query_points = (
        locations.withColumns(
            {
                "patch_x": cells_near("x", margin, patch_size),
                "patch_y": cells_near("y", margin, patch_size),
            }
        )
        .join(patches, _PATCH_KEY)
        .filter("patch < b")
    )
    target_layer = SiteLayer(
        locations.selectExpr("patch AS b", "x AS site_x", "y AS site_y"), reach=distance
    )
    nearest = summarize_nearby(
        query_points,
        {"other": target_layer},
        GridConfig(cell_size=patch_size / 8, keys=["b"]),
    )
    return nearest.filter("other_distance IS NOT NULL").selectExpr(
        "patch AS a", "b", *_PATCH_KEY
    )
