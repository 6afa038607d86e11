"""Process Arrow text columns as NumPy arrays, in sub-batches that limit worker memory usage."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SUB_BATCH_BYTES = 2 << 20
# The odd number nearest to 2^64 divided by the golden ratio, chosen for good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def iter_sub_batches(sizes: np.ndarray) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling about ``SUB_BATCH_BYTES`` each. Rows are never split."""
    batch_ids = (np.cumsum(sizes) - sizes) // SUB_BATCH_BYTES
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(sizes)]
    ):
        yield slice(start, end)


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` to a text column, one sub-batch at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch_fn(texts[row_slice])
                for row_slice in iter_sub_batches(byte_lengths(texts))
            ]
        )

    return arrow_udf(apply, result_type)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their n + 1 boundary offsets. Nulls are treated as empty."""
    binary_array = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the slices of ``values`` delimited by ``offsets`` into binary values that are opaque to Spark."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int64)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_arrays(
    packed: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Reverse ``pack_arrays``, returning the values and offsets."""
    data, offsets = to_utf8_buffer(packed.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each element's zero-based position in its group."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def update_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each sequence's 64-bit hash with its next value, in place."""
    hashes += values
    hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> 29
    return hashes


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start
