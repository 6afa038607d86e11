"""Content-defined chunking of text using a Gear rolling hash.

Text is split at word boundaries whose hash is the minimum of a sliding window of ``max_words`` boundaries. Unlike a
bit mask test, this limits chunk size without forced splits, so every boundary depends only on nearby content. An
insertion affects only the surrounding chunks, and duplicate passages are chunked identically except near their ends.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from cityreach.llm.batches import update_hashes, to_utf8_buffer

# Each step shifts the 16-bit hash by one bit, so it depends on the last 16 bytes.
WINDOW_BYTES = 16
GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)
# UTF-8 lead bytes of U+3000 to U+9FFF. These scripts have no spaces, so each character counts as a word.
_UNSPACED_FIRST, _UNSPACED_LAST = 0xE3, 0xE9


class Chunks(NamedTuple):
    """Parallel arrays holding each chunk's source row index, byte span within that text, word count and digest."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    words: np.ndarray
    digest: np.ndarray


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte by summing windows of doubling length."""
    hashes, width = GEAR_TABLE[data], 1
    while width < WINDOW_BYTES:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def split_into_chunks(texts: pa.Array, max_words: int) -> Chunks:
    """Split each text, without gaps or overlap, into chunks of up to ``max_words`` words (about half on average)."""
    data, offsets = to_utf8_buffer(texts)
    is_whitespace = data <= ord(" ")
    is_word_start = (data >= _UNSPACED_FIRST) & (data <= _UNSPACED_LAST)
    is_word_start[1:] |= is_whitespace[:-1] & ~is_whitespace[1:]
    is_word_start[offsets[offsets < len(data)]] = True
    word_starts = np.flatnonzero(is_word_start)
    row_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(word_starts, offsets))
    )

    # Exclude hashes whose window still includes bytes from the previous text.
    offsets_in_text = word_starts - offsets[row_ids]
    has_full_window = offsets_in_text >= WINDOW_BYTES
    hashes = np.where(
        has_full_window,
        compute_gear_hashes(data)[word_starts - 1].astype(np.int32),
        1 << 16,
    )
    boundaries = np.flatnonzero(
        (has_full_window & _is_window_minimum(hashes, row_ids, max_words))
        | (offsets_in_text == 0)
    )

    raw_bytes = data.tobytes()
    starts = word_starts[boundaries]
    row_ids = row_ids[boundaries]
    ends = starts + np.diff(starts, append=len(data))
    digests = [
        xxhash.xxh3_64_intdigest(raw_bytes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    word_counts = np.diff(boundaries, append=len(word_starts))
    return Chunks(
        row_ids,
        starts - offsets[row_ids],
        ends - offsets[row_ids],
        word_counts,
        np.array(digests, np.uint64).view(np.int64),
    )


def build_chunk_runs(chunks: Chunks, min_words: int) -> Chunks:
    """Return the shortest runs of at least ``min_words`` words that start or end at each chunk, sorted by position.

    A run's digest is a chained hash of its chunk digests. Any longer run is covered by the minimal runs it contains.
    """
    n_chunks = len(chunks.row)
    chunk_ids = np.arange(n_chunks)
    word_offsets = np.concatenate([[0], np.cumsum(chunks.words)])
    end_by_start = np.searchsorted(word_offsets, word_offsets[:-1] + min_words) - 1
    start_by_end = (
        np.searchsorted(word_offsets, word_offsets[1:] - min_words, side="right") - 1
    )
    starts_run = end_by_start < n_chunks
    ends_other_run = (start_by_end >= 0) & (end_by_start[start_by_end] != chunk_ids)
    first = np.concatenate([chunk_ids[starts_run], start_by_end[ends_other_run]])
    last = np.concatenate([end_by_start[starts_run], chunk_ids[ends_other_run]])
    run_indices = np.argsort(first, kind="stable")
    run_indices = run_indices[
        chunks.row[first[run_indices]] == chunks.row[last[run_indices]]
    ]
    first = first[run_indices]
    last = last[run_indices]

    digests = np.zeros(len(first), np.uint64)
    active_runs = np.arange(len(first))
    for step in range(min_words):
        active_runs = active_runs[first[active_runs] + step <= last[active_runs]]
        digests[active_runs] = update_hashes(
            digests[active_runs],
            chunks.digest.view(np.uint64)[first[active_runs] + step],
        )
    word_counts = word_offsets[last + 1] - word_offsets[first]
    return Chunks(
        chunks.row[first],
        chunks.start[first],
        chunks.end[last],
        word_counts,
        digests.view(np.int64),
    )


def _is_window_minimum(
    values: np.ndarray, row_ids: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of values that are the minimum of any sliding window of ``width`` values within their row."""
    n_windows = max(len(values) - width + 1, 0)
    window_mins = np.where(
        row_ids[:n_windows] == row_ids[width - 1 :], values[:n_windows], -1
    )
    for step in range(1, width):
        np.minimum(window_mins, values[step : step + n_windows], out=window_mins)
    is_minimum = np.zeros(len(values), bool)
    for step in range(width):
        is_minimum[step : step + n_windows] |= (
            values[step : step + n_windows] == window_mins
        )
    return is_minimum
