"""Exact betweenness and reach centrality for every node, over shortest paths up to a distance limit."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityreach.operators.local_graph import LocalGraph
from cityreach.operators.patches import split_oversized_patches, with_patches
from cityreach.operators.routing import compute_shortest_distances
from cityreach.operators.skew import task_count
from cityreach.sources.scratch import materialize

_CENTRALITY_COLUMNS = ["reach", "total_length", "betweenness"]
# Path lengths that differ by less than this are treated as equal.
_TIE_TOLERANCE = 1e-6
_ARCS_PER_TASK = 150_000


def compute_local_centrality(
    arcs: DataFrame, limit: float, crew_size: int = 2000, max_arcs: int = 250_000
) -> DataFrame:
    """Compute ``reach``, ``total_length`` of the shortest paths, and ``betweenness`` for each ``node`` with an arc.

    Brandes' algorithm (2001) runs on each partition of nearby source nodes and its reachable arcs, and the partial
    results are summed.
    """

    def compute_partition(source_nodes: pa.Table, reachable_arcs: pa.Table) -> pa.Table:
        return _compute_partial_centrality(source_nodes, reachable_arcs, limit)

    num_tasks = task_count(arcs.sparkSession, arcs.count(), _ARCS_PER_TASK)
    sources_df, reachable_arcs_df = partition_source_nodes(
        arcs, limit, crew_size, max_arcs
    )
    sources_df, reachable_arcs_df = (
        df.repartition(num_tasks, "crew").groupBy("crew")
        for df in (sources_df, reachable_arcs_df)
    )
    partials_df = sources_df.cogroup(reachable_arcs_df).applyInArrow(
        compute_partition,
        "node bigint, reach bigint, total_length double, betweenness double",
    )
    return partials_df.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in _CENTRALITY_COLUMNS)
    )


def partition_source_nodes(
    arcs: DataFrame, limit: float, crew_size: int, max_arcs: int
) -> tuple[DataFrame, DataFrame]:
    """Return each ``node`` with its partition ID (``crew``), and the arcs starting within ``limit`` of each partition.

    A partition starts as a patch of ``crew_size`` arcs. It is split further while more than ``max_arcs`` arcs are
    reachable from it, down to a single node if necessary.
    """
    patches_df = with_patches(arcs, crew_size)
    while patches_df is not None:
        sources_df = materialize(
            patches_df.selectExpr("patch AS crew", "tail AS node").distinct()
        )
        distances_df = compute_shortest_distances(
            arcs,
            sources_df.selectExpr("crew AS source", "node", "0D AS distance"),
            limit,
        )
        reachable_arcs_df = materialize(
            distances_df.selectExpr("source AS crew", "node AS tail").join(
                arcs.select("tail", "head", "length"), "tail"
            )
        )
        patches_df = split_oversized_patches(
            patches_df,
            max_arcs,
            reachable_arcs_df.groupBy("crew").count().toDF("patch", "load"),
        )
    return sources_df, reachable_arcs_df


def _compute_partial_centrality(
    source_nodes: pa.Table, arcs: pa.Table, limit: float
) -> pa.Table:
    graph = LocalGraph(arcs)
    reach = np.zeros(graph.size, np.int64)
    total_length = np.zeros(graph.size)
    betweenness = np.zeros(graph.size)
    nodes = source_nodes["node"].to_numpy()
    for sources, labels, distance in graph.search(
        nodes, nodes, np.zeros(len(nodes)), limit
    ):
        source_idx = np.searchsorted(graph.nodes, sources)[labels // graph.size]
        has_positive_distance = distance[labels] > 0
        np.add.at(reach, source_idx[has_positive_distance], 1)
        np.add.at(total_length, source_idx, distance[labels])
        # Divide by two because each pair is counted from both endpoints.
        np.add.at(
            betweenness,
            labels % graph.size,
            _accumulate_dependencies(graph, labels, distance)
            * has_positive_distance
            / 2,
        )
    return pa.table(
        [graph.nodes, reach, total_length, betweenness], ["node", *_CENTRALITY_COLUMNS]
    )


def _accumulate_dependencies(
    graph: LocalGraph, labels: np.ndarray, distance: np.ndarray
) -> np.ndarray:
    """For each (source, node) label, sum over destinations the fraction of shortest paths passing through the node."""
    origin, target, length = graph.steps(labels)
    on_shortest_path = (
        np.abs(distance[origin] + length - distance[target]) < _TIE_TOLERANCE
    ) & (distance[origin] < distance[target])
    origin = np.searchsorted(labels, origin[on_shortest_path])
    target = np.searchsorted(labels, target[on_shortest_path])

    in_degree = np.bincount(target, minlength=len(labels))
    path_counts = (in_degree == 0).astype(float)
    levels, pending = [], np.arange(len(origin))
    while pending.size:
        is_ready = in_degree[origin[pending]] == 0
        level = pending[is_ready]
        pending = pending[~is_ready]
        np.add.at(path_counts, target[level], path_counts[origin[level]])
        np.subtract.at(in_degree, target[level], 1)
        levels.append(level)

    dependency = np.zeros(len(labels))
    for level in reversed(levels):
        pred, succ = origin[level], target[level]
        np.add.at(
            dependency,
            pred,
            path_counts[pred] / path_counts[succ] * (1 + dependency[succ]),
        )
    return dependency
