"""Convert texts to sets of tokens, the 64-bit hashes of their word shingles."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cityreach.llm.batches import update_hashes, mark_run_starts, to_utf8_buffer


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``width`` words yields a
    single shingle of all its words, and a text with no words yields none.
    """
    word_hashes, offsets = _hash_words(texts)
    tokens = _hash_shingles(word_hashes, width)
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start >= width:
            sorted_tokens = np.sort(tokens[start : end - width + 1])
            shingle_sets.append(sorted_tokens[mark_run_starts(sorted_tokens)])
        else:
            shingle_sets.append(
                _hash_shingles(word_hashes[start:end], max(end - start, 1))
            )
    return shingle_sets


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all word hashes and each text's offset into it."""
    split_texts = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = split_texts.flatten().dictionary_encode()
    data, byte_offsets = to_utf8_buffer(encoded.dictionary)
    vocab_bytes = data.tobytes()
    codes = encoded.indices.to_numpy()
    hashes = np.array(
        [
            xxhash.xxh3_64_intdigest(vocab_bytes[start:end])
            for start, end in pairwise(byte_offsets.tolist())
        ],
        np.uint64,
    )
    # Skip the empty strings produced by leading or trailing whitespace.
    word_idx = np.flatnonzero((np.diff(byte_offsets) > 0)[codes])
    return hashes[codes[word_idx]], np.searchsorted(
        word_idx, split_texts.offsets.to_numpy()
    )


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive words."""
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        update_hashes(hashes, word_hashes[offset : offset + len(hashes)])
    return hashes
