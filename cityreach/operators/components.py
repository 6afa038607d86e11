"""Connected components for spatial graphs, whose paths can be thousands of edges long."""

import math
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, first, row_number

from cityreach.operators.skew import broadcast_if_small
from cityreach.sources.scratch import materialize_with


def with_connected_components(
    df: DataFrame,
    node_column: str,
    edges: DataFrame,
    spatial_keys: Sequence[str],
    links_per_task: int = 250_000,
) -> DataFrame:
    """Add ``component``, the id of an arbitrary representative node connected to ``node_column`` by ``edges``.

    The edges (``a``, ``b``) are range-partitioned by ``spatial_keys``, which splits hot keys evenly and preserves
    locality. Each task contracts its local components. Only nodes that appear in several partitions produce edges for
    the next iteration, so the graph shrinks to the partition boundaries. This takes two or three iterations, whereas
    label propagation needs one per hop. The spatial keys affect only the number of iterations.
    """
    edges, metrics = materialize_with(
        edges.select("a", "b", *spatial_keys), open=F.count("*")
    )
    node_window = Window.partitionBy("node").orderBy("root")
    root_mappings = []
    for seed in count():
        if not metrics["open"]:
            break
        num_partitions = math.ceil(metrics["open"] / links_per_task)
        if root_mappings and num_partitions > 1:
            edges = edges.dropDuplicates(["a", "b"])
        roots, metrics = materialize_with(
            _contract_local_components(
                edges.repartitionByRange(num_partitions, *spatial_keys, "a", "b"),
                spatial_keys,
                seed,
            ).withColumns(
                {
                    "merged": first("root").over(node_window),
                    "is_first": row_number().over(node_window) == 1,
                }
            ),
            nodes=count_if("is_first"),
            open=count_if(col("root") != col("merged")),
        )
        root_mappings.append(
            (
                roots.where("is_first").selectExpr("node AS component", "merged"),
                metrics["nodes"],
            )
        )
        edges = roots.where("root != merged").selectExpr(
            "merged AS a", "root AS b", *spatial_keys
        )

    labelled = df.withColumn("component", col(node_column))
    for root_mapping, num_rows in root_mappings:
        labelled = labelled.join(
            broadcast_if_small(root_mapping, num_rows), "component", "left"
        )
        labelled = labelled.withColumn(
            "component", coalesce("merged", "component")
        ).drop("merged")
    return labelled.select(*df.columns, "component")


def _contract_local_components(
    edges: DataFrame, spatial_keys: Sequence[str], seed: int
) -> DataFrame:
    """Map each ``node`` in each partition to the ``root`` of its local component and the root's spatial keys.

    The root is the node with the smallest hash. The hash is reseeded per iteration, so no id order stalls convergence.
    """

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not (frames := list(batches)):
            return
        local_edges = pd.concat(frames, ignore_index=True)
        endpoints, nodes = pd.factorize(
            np.concatenate([local_edges["a"], local_edges["b"]])
        )
        hash_order = np.argsort(
            pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
        )
        nodes = nodes[hash_order]
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        roots = _find_component_roots(endpoints, len(nodes))
        edge_by_node = np.empty(len(nodes), dtype=np.int64)
        edge_by_node[endpoints] = np.arange(len(local_edges))
        yield local_edges.drop(columns=["a", "b"]).iloc[edge_by_node[roots]].assign(
            node=nodes, root=nodes[roots]
        )

    return edges.mapInPandas(
        contract_partition,
        edges.selectExpr("a AS node", "a AS root", *spatial_keys).schema,
    )


def _find_component_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's component, using vectorized union-find with path compression."""
    parent = np.arange(num_nodes)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return parent
