"""Token document frequencies, computed with about four shuffled bytes per token.

Each block of texts emits one packed row per token bucket, and receives totals only for tokens that occur more than
once in the corpus. Tokens are keyed by their leading bits: the bucket bits plus 32 more. Rare key collisions
overcount a token equally for every text, which can lengthen a prefix but never causes a missed pair.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cityreach.llm.batches import pack_arrays, mark_run_starts, unpack_arrays

BUCKET_COUNTS_SCHEMA = "block long, bucket long, keys binary, counts binary"


def count_block_tokens(block_id: int, tokens: np.ndarray, bucket_bits: int) -> pa.Table:
    """Return a block's partial counts: one row per bucket with its distinct token keys and their counts."""
    keys = np.sort(_get_token_keys(tokens, bucket_bits))
    key_starts = np.flatnonzero(mark_run_starts(keys))
    keys, counts = keys[key_starts], np.diff(key_starts, append=len(keys))
    bucket_starts = np.flatnonzero(mark_run_starts(keys >> 32))
    return _build_bucket_counts_table(
        np.full(len(bucket_starts), block_id),
        keys[bucket_starts] >> 32,
        keys,
        counts,
        np.append(bucket_starts, len(keys)),
    )


def count_in_bucket(parcels: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return each block's keys with their corpus totals, omitting totals of 1."""
    keys, offsets = unpack_arrays(parcels["keys"], np.uint32)
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.bincount(codes, unpack_arrays(parcels["counts"], np.uint32)[0]).clip(
        max=2**32 - 1
    )[codes]
    shared_idx = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared_idx, offsets)
    corpus_counts = _build_bucket_counts_table(
        parcels["block"].to_numpy(),
        parcels["bucket"].to_numpy(),
        keys[shared_idx],
        totals[shared_idx],
        offsets,
    )
    return corpus_counts.filter(np.diff(offsets) > 0)


def look_up_corpus_counts(
    corpus_counts: pa.Table, tokens: np.ndarray, bucket_bits: int
) -> np.ndarray:
    """Look up each of a block's tokens in that block's ``corpus_counts``, defaulting to 1."""
    keys, offsets = unpack_arrays(corpus_counts["keys"], np.uint32)
    full_keys = (
        np.repeat(
            corpus_counts["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        << 32
        | keys
    )
    indices = (
        pc.index_in(_get_token_keys(tokens, bucket_bits), pa.array(full_keys))
        .fill_null(len(full_keys))
        .to_numpy()
    )
    return np.append(
        unpack_arrays(corpus_counts["counts"], np.uint32)[0], np.uint32(1)
    )[indices]


def _get_token_keys(tokens: np.ndarray, bucket_bits: int) -> np.ndarray:
    return tokens >> (32 - bucket_bits)


def _build_bucket_counts_table(
    block_ids: np.ndarray,
    bucket_ids: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    return pa.table(
        {
            "block": block_ids.astype(np.int64),
            "bucket": bucket_ids.astype(np.int64),
            "keys": pack_arrays(keys.astype(np.uint32), offsets),
            "counts": pack_arrays(counts.astype(np.uint32), offsets),
        }
    )
