"""Prefix-filter signatures, chosen so that any two similar sets share at least one.

Tokens are ordered by ascending document frequency. A rare token is a signature by itself. Frequent tokens would
generate too many candidates, so they are hashed into groups, and a signature is a combination of ``k`` tokens from
one group: two, or three in the highest frequency class.

Consider the first combination that two sets share. Before its last token they share at most ``k - 1`` tokens per
group, so every additional token in a group is a guaranteed mismatch. A set's prefix is extended until these
mismatches alone rule out a match. They also bound the overlap, and therefore the size of a matching set. That size
bound is the signature's ``reach``.
"""

from typing import NamedTuple

import numpy as np

from cityreach.llm.batches import expand_counts, mark_run_starts

# Required overlap per group, indexed by k. The groups together absorb less than the full overlap (1/24 + 2/6), so
# similar sets always share a combination. Fewer groups are more selective but generate more combinations.
_OVERLAP_PER_GROUP = np.array([1, 1, 24, 6])


class SimilarityConfig(NamedTuple):
    """Join settings: texts match if their ``width``-word shingle sets have Jaccard similarity of at least ``percent``.

    Tokens with a document frequency above ``pairs_above`` or ``triples_above`` are indexed in pairs or triples,
    respectively. These two thresholds affect only performance.
    """

    width: int = 5
    percent: int = 75
    pairs_above: int = 64
    triples_above: int = 65_536

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of tokens that a set of ``size`` must share with any match."""
        return -(-size * self.percent // 100)

    def reach(self, overlap: int | np.ndarray, size: int) -> int | np.ndarray:
        """Return the size of the largest set that can match a set of ``size`` with the given overlap."""
        return overlap * (100 + self.percent) // self.percent - size


def compute_prefix_signatures(
    tokens: np.ndarray, counts: np.ndarray, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct signatures and their size bounds, given tokens in ascending order and their corpus counts.

    Both sets in a pair must group their tokens identically, so the number of groups depends on the smaller set's size,
    rounded down to a power of two. Signatures are generated for every such power that a matching pair could use.
    """
    size = len(tokens)
    min_overlap = config.least_overlap(len(tokens))
    # Tokens unique to this text count as mismatches up front.
    frequency_order = np.argsort(counts, kind="stable")[np.count_nonzero(counts == 1) :]
    tokens = tokens[frequency_order]
    frequency_classes = 1 + np.searchsorted(
        [config.pairs_above, config.triples_above], counts[frequency_order]
    )
    signatures, size_bounds = [], []
    for exponent in range(min_overlap.bit_length() - 1, size.bit_length()):
        num_groups = (
            config.least_overlap(1 << exponent) // _OVERLAP_PER_GROUP[frequency_classes]
        )
        k = np.where(num_groups > 0, frequency_classes, 1)
        group_ids = (tokens >> 1).astype(np.int64) % np.maximum(num_groups, 1) * len(
            _OVERLAP_PER_GROUP
        ) + k
        group_order = np.argsort(group_ids, kind="stable")
        sorted_pos = np.argsort(group_order)
        group_start = np.searchsorted(group_ids[group_order], group_ids)

        is_mismatch = sorted_pos - group_start >= k - 1
        size_bound = config.reach(
            len(tokens) - (np.cumsum(is_mismatch) - is_mismatch), size
        )
        last_idx = np.flatnonzero(
            is_mismatch & (size_bound >= max(min_overlap, 1 << exponent))
        )
        # Extend each combination backwards from its last token, using earlier tokens in the same group.
        signature = tokens[last_idx]
        current_pos = sorted_pos[last_idx]
        num_tokens = 1
        while len(last_idx):
            is_complete = k[last_idx] == num_tokens
            signatures.append(signature[is_complete])
            size_bounds.append(size_bound[last_idx[is_complete]])
            parent_idx, group_offset = expand_counts(
                np.where(is_complete, 0, current_pos - group_start[last_idx])
            )
            last_idx = last_idx[parent_idx]
            num_tokens = num_tokens + 1
            current_pos = group_start[last_idx] + group_offset
            signature = signature[parent_idx] + tokens[group_order[current_pos]]
    if not signatures:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    signatures = np.concatenate(signatures).view(np.int64)
    size_bounds = np.concatenate(size_bounds)
    max_bound_idx = np.lexsort((-size_bounds, signatures))
    max_bound_idx = max_bound_idx[mark_run_starts(signatures[max_bound_idx])]
    return signatures[max_bound_idx], size_bounds[max_bound_idx]
