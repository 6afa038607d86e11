"""Exact Jaccard verification of candidate pairs within a single task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cityreach.llm.batches import expand_counts, mark_run_starts, unpack_arrays
from cityreach.llm.similarity.signatures import SimilarityConfig

# The IDs of two sets and their Jaccard similarity.
Link = tuple[int, int, float]


class CandidateVerifier:
    """Find similar sets using an inverted index of signatures. Sets are identified by their ``component`` column.

    Probe sets (``is_visitor``) are compared with the block's resident sets, and residents with each other if
    ``among_residents`` is set. Candidates share a signature and satisfy each other's size bound (``reach``) for it.
    Each posting list starts with its leader: the set with the highest ratio of reach to size, which is the most
    likely to match the others.
    """

    def __init__(self, sets: pa.Table, rule: SimilarityConfig, among_residents: bool):
        self._rule = rule
        self._among_residents = among_residents
        self._name, self._size, self._is_visitor = (
            sets[name].to_numpy() for name in ("component", "size", "is_visitor")
        )
        tokens, offsets = unpack_arrays(sets["tokens"], np.uint64)
        self._tokens = np.split(tokens, offsets[1:-1])

        postings = sets["postings"].combine_chunks()
        signatures, self._reach = (
            field.to_numpy() for field in postings.flatten().flatten()
        )
        self._offsets = postings.offsets.to_numpy() - postings.offsets[0].as_py()
        self._owner = np.repeat(np.arange(len(sets)), np.diff(self._offsets))
        self._index = np.lexsort((-self._reach / self._size[self._owner], signatures))
        # For each posting, store the index offset and length of its signature's posting list.
        list_starts = np.flatnonzero(mark_run_starts(signatures[self._index]))
        list_idx = np.searchsorted(signatures[self._index[list_starts]], signatures)
        self._head = list_starts[list_idx]
        self._length = np.diff(list_starts, append=len(signatures))[list_idx]
        self._has_scanned = np.zeros(len(signatures), bool)

    def spanning_links(self) -> Iterator[Link]:
        """Yield a spanning forest of the similarity graph. Sets that are already connected are never compared.

        Each set is first compared with the leaders of its signatures. It then scans a full posting list only if it
        is still not connected to that list's leader, which holds for at least one of any two unconnected sets.
        """
        components = self._name.copy()
        leaders = self._owner[self._index[self._head]]
        for whole_lists in (False, True):
            for set_idx, (start, end) in enumerate(pairwise(self._offsets.tolist())):
                postings = start + np.flatnonzero(
                    components[leaders[start:end]] != components[set_idx]
                )
                for candidate_idx in self._candidates(set_idx, postings, whole_lists):
                    if components[candidate_idx] != components[set_idx] and (
                        link := self._verify(set_idx, candidate_idx)
                    ):
                        components[components == components[set_idx]] = components[
                            candidate_idx
                        ]
                        yield link

    def all_links(self) -> Iterator[Link]:
        """Yield every similar pair exactly once."""
        for set_idx, (start, end) in enumerate(pairwise(self._offsets.tolist())):
            for candidate_idx in self._candidates(
                set_idx, np.arange(start, end), whole_lists=True
            ):
                if link := self._verify(set_idx, candidate_idx):
                    yield link

    def _candidates(
        self, set_idx: int, postings: np.ndarray, whole_lists: bool
    ) -> list[int]:
        """Return candidates among the posting lists' leaders or members, except those that already checked this set."""
        if not len(postings):
            return []
        list_offset = 0
        if whole_lists:
            self._has_scanned[postings] = True
            posting_idx, list_offset = expand_counts(self._length[postings])
            postings = postings[posting_idx]
        candidate_postings = self._index[self._head[postings] + list_offset]
        candidates = self._owner[candidate_postings]
        can_match = (self._size[candidates] <= self._reach[postings]) & (
            self._size[set_idx] <= self._reach[candidate_postings]
        )
        if self._is_visitor[set_idx] or not self._among_residents:
            can_match &= self._is_visitor[candidates] != self._is_visitor[set_idx]
        return np.unique(
            candidates[can_match & ~self._has_scanned[candidate_postings]]
        ).tolist()

    def _verify(self, left_idx: int, right_idx: int) -> Link | None:
        left_tokens = self._tokens[left_idx]
        right_tokens = self._tokens[right_idx]
        overlap = np.count_nonzero(
            right_tokens.take(right_tokens.searchsorted(left_tokens), mode="clip")
            == left_tokens
        )
        union_size = self._size[left_idx] + self._size[right_idx] - overlap
        if 100 * overlap < self._rule.percent * union_size:
            return None
        return (
            *sorted((self._name[left_idx], self._name[right_idx])),
            overlap / union_size,
        )
