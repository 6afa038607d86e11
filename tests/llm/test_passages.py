"""Test content-defined chunking against a byte-by-byte reference, and deduplication of injected passages."""

import random
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cityreach.llm.chunking import GEAR_TABLE, WINDOW_BYTES, split_into_chunks
from cityreach.llm.passages import remove_spans, find_repeated_spans
from cityreach.llm.queries import without_repeated_passages
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_sorted,
    words,
)
from tests.support import read_table


def reference_chunks(text: str | None, max_words: int = 10) -> list[tuple[bytes, int]]:
    """Return the content and word count of each chunk."""
    data = (text or "").encode()
    gear_table = GEAR_TABLE.tolist()
    rolling_hash = 0
    word_starts = []
    for offset, byte in enumerate(data):
        if offset == 0 or data[offset - 1] <= 32 < byte or 0xE3 <= byte <= 0xE9:
            word_starts.append(
                (offset, rolling_hash if offset >= WINDOW_BYTES else 1 << 16)
            )
        rolling_hash = ((rolling_hash << 1) + gear_table[byte]) & 0xFFFF
    boundaries = {0, len(word_starts)}
    for start in range(len(word_starts) - max_words + 1):
        window = range(start, start + max_words)
        min_hash = min(word_starts[i][1] for i in window)
        boundaries.update(i for i in window if word_starts[i][1] == min_hash < 1 << 16)
    word_starts.append((len(data), None))
    return [
        (data[word_starts[a][0] : word_starts[b][0]], b - a)
        for a, b in pairwise(sorted(boundaries))
    ]


def brute_force(rows):
    seen_spans, cleaned_texts = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        chunks, duplicate_indices = reference_chunks(text), set()
        for start in range(len(chunks)):
            span, span_word_count = (), 0
            for content, word_count in chunks[start : start + 24]:
                span = (*span, content)
                span_word_count = span_word_count + word_count
                if span_word_count >= 24 and span in seen_spans:
                    duplicate_indices.update(range(start, start + len(span)))
                seen_spans.add(span)
        retained_chunks = (
            content
            for index, (content, _) in enumerate(chunks)
            if index not in duplicate_indices
        )
        cleaned_texts[doc_id, text] = text and b"".join(retained_chunks).decode()
    return sort_rows((row[0], cleaned_texts[row[:2]]) for row in rows)


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("ab é語\n", max_size=120), min_size=1, max_size=5),
    st.integers(1, 10),
)
def test_chunks_are_independent_of_other_texts_in_batch(texts, max_words):
    chunks = split_into_chunks(pa.array(texts, pa.string()), max_words)
    actual = [
        (texts[row_index].encode()[start:end], word_count)
        for row_index, start, end, word_count, _ in zip(*chunks)
    ]
    assert actual == [
        chunk for text in texts for chunk in reference_chunks(text, max_words)
    ]


def test_insertion_changes_only_nearby_chunks():
    text = random_text(random.Random(1), 2000)
    before, after = (
        set(split_into_chunks(pa.array([t]), 10).digest)
        for t in (text, text[:700] + "x y" + text[700:])
    )
    assert len(before) > 300 and len(before - after) <= 5


def test_detects_all_duplicate_passages_over_fifty_words_and_preserves_other_texts(
    spark,
):
    rng = random.Random(2)
    passages = [random_text(rng, 51) for _ in range(150)] + [
        " ".join(rng.choices("abcdefgh", k=51)) for _ in range(150)
    ]
    short_passage = random_text(rng, 20)
    texts = [
        " ".join([*words(rng, rng.randrange(40)), passage, *words(rng, 30)])
        for passage in passages * 2 + [short_passage] * 50
    ]
    docs = documents(spark, list(enumerate(texts)))
    actual = remove_spans(docs, find_repeated_spans(docs)).collect()
    assert sorted(
        row.doc_id for row in actual if row.text != texts[row.doc_id]
    ) == list(range(300, 600))
    assert all(
        len(row.text) + row.removed_bytes == len(texts[row.doc_id]) for row in actual
    )


def test_ignores_repeated_phrases_below_minimum_length(spark):
    tokens = words(random.Random(4), 120)
    phrases = [" ".join(tokens[start : start + 23]) for start in range(len(tokens))]
    assert (
        find_repeated_spans(
            documents(spark, list(enumerate([*phrases, " ".join(tokens)])))
        ).collect()
        == []
    )


def test_handles_edge_case_rows_hot_passages_and_duplicates_within_a_text(
    spark, limit_broadcasts
):
    limit_broadcasts(0)
    rng = random.Random(3)
    hot_passage = random_text(rng, 80, "cc")
    repeated_passage = random_text(rng, 90)
    rows = (
        edge_case_rows()
        + [(n, f"{random_text(rng, n % 7)} {hot_passage}") for n in range(60)]
        + [(60, f"{repeated_passage} {repeated_passage}")]
    )
    rows += [(61, hot_passage), (61, hot_passage), (62, "ha " * 500)]
    docs = documents(spark, rows)
    assert collect_sorted(
        remove_spans(docs, find_repeated_spans(docs)).select("doc_id", "text")
    ) == brute_force(rows)


def test_corpus_matches_brute_force(spark, sample_dir):
    rows = list(read_table(sample_dir, "documents").itertuples(index=False, name=None))
    assert collect_sorted(
        without_repeated_passages(spark, sample_dir).select("doc_id", "text")
    ) == brute_force(rows)


def test_empty_table(spark):
    docs = documents(spark, [])
    assert remove_spans(docs, find_repeated_spans(docs)).collect() == []
