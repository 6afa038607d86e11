"""Test index search and contamination detection against brute-force scans. All benchmark items are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from cityreach.llm.contamination import compute_benchmark_overlap
from cityreach.llm.positional_index import build_index, find_phrases, tokenize
from tests.llm.support import (
    documents,
    sort_rows,
    lower_words,
    edge_case_rows,
    random_text,
    create_df,
    collect_sorted,
    with_clashing_columns,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_SCHEMA = "item_id long, text string"


def brute_force(rows, items):
    ngrams = []
    for item_id, text in items:
        if words := lower_words(text, WORD_PATTERN):
            ngrams += [
                (item_id, words[pos : pos + 13])
                for pos in range(max(len(words) - 12, 1))
            ]
    for doc_id, text, *_ in rows:
        words, matched_positions, matched_ids = (
            lower_words(text, WORD_PATTERN),
            set(),
            set(),
        )
        for item_id, ngram in ngrams:
            for pos in (pos for pos, word in enumerate(words) if word == ngram[0]):
                if words[pos : pos + len(ngram)] == ngram:
                    matched_positions.update(range(pos, pos + len(ngram)))
                    matched_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_ids - {None}
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(words)


def test_overlap_matches_brute_force(spark, limit_broadcasts):
    limit_broadcasts(0)
    rng = random.Random(1)
    long_item_words = random_text(rng, 30, "bb").split()
    short_item = "Élan vital 42"
    items = [
        (10, " ".join(long_item_words)),
        (9, " ".join(long_item_words[:14])),
        (9, " ".join(long_item_words[:14])),
        (2, short_item),
        (3, "lonely"),
    ]
    items += [(4, None), (5, " ... "), (None, "without an id"), (6, "ha " * 13)]
    ngram = " ".join(long_item_words[17:])
    texts = [
        ", ".join(long_item_words).upper().replace("Ü", "ü"),
        " ".join(long_item_words[:12]),
        f"{ngram} {random_text(rng, 247)}",
        f"{random_text(rng, 248)} {ngram}",
        f"{short_item}_{short_item}! élan vital 42",
        "Lonely without an ID",
        "ha " * 40,
        " ".join([*long_item_words[17:23], "slipped", *long_item_words[23:]]),
    ]
    rows = (
        edge_case_rows()
        + list(enumerate(texts))
        + [(None, ngram), (-6, ngram), (-6, ngram)]
    )
    actual = compute_benchmark_overlap(
        documents(spark, rows),
        with_clashing_columns(create_df(spark, ITEM_SCHEMA, items)),
        slop=1,
    )
    actual = actual.select(
        "doc.doc_id", "n_words", "n_hit", "item_ids", "contaminated", "near_item_ids"
    ).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(brute_force(rows, items))
    assert {row.doc_id for row in actual if row.contaminated} == {
        0,
        2,
        4,
        5,
        6,
        None,
        -6,
    }
    assert [(row.doc_id, row.near_item_ids) for row in actual if row.near_item_ids] == [
        (7, [10])
    ]


@pytest.mark.parametrize("slop", [0, 2])
def test_stored_index_search_matches_brute_force(spark, tmp_path, slop):
    rng = random.Random(2)
    texts = [
        rng.choices("abcdef", [20, 9, 5, 3, 2, 1], k=rng.randrange(60))
        for _ in range(30)
    ]
    phrases = [rng.choices("abcdeg", k=rng.randint(1, 4)) for _ in range(25)]
    build_index(
        documents(spark, [(n, " ".join(text)) for n, text in enumerate(texts)]),
        str(tmp_path / "index"),
    )
    phrases_df = create_df(
        spark,
        "phrase_id long, text string",
        [(n, " ".join(terms)) for n, terms in enumerate(phrases)],
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    matches_df = find_phrases(
        index_df, phrases_df.withColumn("terms", tokenize(col("text"))), slop
    )

    expected = []
    for phrase_id, terms in enumerate(phrases):
        rarest_offset = min(
            range(len(terms)),
            key=lambda offset: sum(text.count(terms[offset]) for text in texts),
        )
        for doc_id, text in enumerate(texts):
            for start in (
                pos - rarest_offset
                for pos, word in enumerate(text)
                if word == terms[rarest_offset]
            ):
                max_distance = max(
                    min(
                        (
                            abs(pos - start - offset)
                            for pos, word in enumerate(text)
                            if word == term
                        ),
                        default=99,
                    )
                    for offset, term in enumerate(terms)
                )
                if max_distance <= slop:
                    expected.append((doc_id, phrase_id, start, max_distance == 0))
    assert collect_sorted(
        matches_df.select("doc.doc_id", "phrase_id", "start", "is_exact")
    ) == sort_rows(expected)


def test_empty_tables(spark):
    assert (
        compute_benchmark_overlap(
            documents(spark, []), create_df(spark, ITEM_SCHEMA, [(1, "a b")])
        ).collect()
        == []
    )
    (row,) = compute_benchmark_overlap(
        documents(spark, [(1, "a b")]), create_df(spark, ITEM_SCHEMA, [])
    ).collect()
    assert row[1:] == (2, 0, [], [], False)
