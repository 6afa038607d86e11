"""Batched shortest-path search from many sources over the subgraph held by a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_LABELS_PER_BATCH = 2_000_000


class LocalGraph:
    """In-memory directed graph of arcs (``tail``, ``head``, ``length``), indexed by tail node.

    A label identifies a (source, node) pair and is encoded as ``source_index * size + node_index``.
    """

    def __init__(self, arcs: pa.Table):
        arcs = arcs.sort_by("tail")
        endpoints = np.stack([arcs["tail"].to_numpy(), arcs["head"].to_numpy()])
        self.nodes = np.unique(endpoints)
        self.size = len(self.nodes)
        tail, head = np.searchsorted(self.nodes, endpoints)
        self._first_arc = np.searchsorted(tail, np.arange(self.size + 1))
        self.has_arcs = np.diff(self._first_arc) > 0
        self._shift = head - tail
        self._length = arcs["length"].to_numpy()

    def search(
        self,
        seed_sources: np.ndarray,
        seed_nodes: np.ndarray,
        seed_distances: np.ndarray,
        limit: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Compute shortest distances up to ``limit`` from seeds of (source, node, initial distance in metres).

        Yields each batch's sources, its sorted reached labels and the distances indexed by label. All batches reuse
        one distance array and update only the labels they reach, so a source's cost depends only on what it reaches.
        """
        order = np.argsort(seed_sources)
        sources, source_indices = np.unique(seed_sources[order], return_inverse=True)
        seed_nodes = np.searchsorted(self.nodes, seed_nodes[order])
        seed_distances = seed_distances[order]
        batch_size = max(1, min(len(sources), _LABELS_PER_BATCH // self.size))
        distances = np.full(batch_size * self.size, np.inf)
        for start in range(0, len(sources), batch_size):
            batch = slice(*np.searchsorted(source_indices, [start, start + batch_size]))
            targets = (source_indices[batch] - start) * self.size + seed_nodes[batch]
            new_distances = seed_distances[batch]
            frontiers = [targets[:0]]
            while (
                is_shorter := (new_distances < distances[targets])
                & (new_distances <= limit)
            ).any():
                np.minimum.at(distances, targets[is_shorter], new_distances[is_shorter])
                frontiers.append(np.unique(targets[is_shorter]))
                origins, targets, lengths = self.steps(frontiers[-1])
                new_distances = distances[origins] + lengths
            labels = np.unique(np.concatenate(frontiers))
            yield sources[start : start + batch_size], labels, distances
            distances[labels] = np.inf

    def steps(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the origin label, target label and length of every outgoing arc of ``labels``."""
        nodes = labels % self.size
        out_degrees = self._first_arc[nodes + 1] - self._first_arc[nodes]
        origins = np.repeat(labels, out_degrees)
        arc_indices = np.repeat(
            self._first_arc[nodes + 1] - np.cumsum(out_degrees), out_degrees
        ) + np.arange(len(origins))
        return origins, origins + self._shift[arc_indices], self._length[arc_indices]
