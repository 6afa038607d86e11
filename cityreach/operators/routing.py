"""Exact shortest paths up to a distance limit, on a network of any size.

A network is a table of arcs: ``city_id``, ``tail``, ``head``, ``length`` and the tail's position ``x``, ``y``.
Every link appears in both directions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cityreach.operators.local_graph import LocalGraph
from cityreach.operators.patches import with_patches
from cityreach.operators.skew import broadcast_if_small, lookup_table
from cityreach.sources.scratch import materialize, materialize_with

_LABEL_COLUMNS = ["source", "node", "distance"]


def compute_shortest_distances(
    arcs: DataFrame, seeds: DataFrame, limit: float, task_rows: int = 250_000
) -> DataFrame:
    """Compute the shortest ``distance`` from each ``source`` to every ``node`` reachable within ``limit``.

    A seed gives the initial distance from a source (a bigint) to a node with arcs. A source may have many seeds.

    Each task fully searches one patch of at most ``task_rows`` arcs, for about as many seeds. Paths that leave a
    patch continue in the next iteration, which visits only the patches that an improved path enters. The number of
    iterations therefore depends on patch boundaries crossed, not arcs, and only boundary distances are propagated.
    Once these converge, a final search from them yields all other distances.
    """
    arcs = with_patches(arcs, task_rows)
    node_patches = materialize(arcs.selectExpr("tail AS node", "patch").distinct())
    min_distance = F.min("distance").alias("distance")
    frontier = best_distances = materialize(
        seeds.filter(col("distance") <= limit)
        .groupBy("source", "node")
        .agg(min_distance)
        .join(node_patches, "node")
    )
    while True:
        candidates = (
            _search_patches(arcs, frontier, limit, task_rows, leaving=True)
            .groupBy("source", "node")
            .agg(min_distance)
        )
        frontier, metrics = materialize_with(
            candidates.join(
                best_distances.selectExpr("source", "node", "distance AS before"),
                ["source", "node"],
                "left",
            )
            .filter("before IS NULL OR distance < before")
            .drop("before")
            .join(node_patches, "node"),
            rows=count("*"),
        )
        if not metrics["rows"]:
            return materialize(
                _search_patches(arcs, best_distances, limit, task_rows, leaving=False)
            )
        unchanged = best_distances.join(
            broadcast_if_small(frontier, metrics["rows"]),
            ["source", "node"],
            "left_anti",
        )
        best_distances = materialize(unchanged.unionByName(frontier))


def _search_patches(
    arcs: DataFrame, seeds: DataFrame, limit: float, task_rows: int, leaving: bool
) -> DataFrame:
    """Return distances from each patch's seeds to its own nodes or, if ``leaving``, to adjacent nodes outside it."""

    def search_patch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        graph = LocalGraph(table.filter(table["tail"].is_valid()))
        patch_seeds = table.filter(table["node"].is_valid())
        for sources, labels, distances in graph.search(
            *(patch_seeds[name].to_numpy() for name in _LABEL_COLUMNS), limit
        ):
            labels = labels[graph.has_arcs[labels % graph.size] != leaving]
            source_idx, node_idx = np.divmod(labels, graph.size)
            yield pa.record_batch(
                [sources[source_idx], graph.nodes[node_idx], distances[labels]],
                _LABEL_COLUMNS,
            )

    tasks = _search_tasks(arcs, seeds, task_rows).groupBy("patch", "part")
    return tasks.applyInArrow(
        search_patch, "source bigint, node bigint, distance double"
    )


def _search_tasks(arcs: DataFrame, seeds: DataFrame, task_rows: int) -> DataFrame:
    """Hash-partition the seeds of each ``patch`` by source, and replicate the patch's arcs to every ``part``."""
    part_counts = lookup_table(
        seeds.groupBy("patch").agg(ceil(count("*") / task_rows).alias("parts"))
    )
    source_part = pmod(xxhash64("source"), "parts")
    all_parts = explode(sequence(lit(0), col("parts") - 1))
    seeds = seeds.join(part_counts, "patch").select(
        "patch", source_part.alias("part"), *_LABEL_COLUMNS
    )
    arcs = arcs.join(part_counts, "patch").select(
        "patch", all_parts.alias("part"), "tail", "head", "length"
    )
    return seeds.unionByName(arcs, allowMissingColumns=True)
