"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cityreach.llm.queries import near_duplicate_groups
from cityreach.llm.similarity.join import (
    drop_near_duplicates,
    near_duplicates,
    find_similar_pairs,
)
from cityreach.llm.similarity.shingles import build_shingle_sets
from cityreach.llm.similarity.signatures import (
    SimilarityConfig,
    compute_prefix_signatures,
)
from cityreach.llm.similarity.verification import CandidateVerifier
from tests.llm.support import (
    documents,
    sort_rows,
    lower_words,
    edge_case_rows,
    collect_sorted,
    words,
)
from tests.support import flood_fill, read_table


def shingles(text, width=5):
    terms = lower_words(text, r"[^\x20\x09-\x0D]+")
    return {
        tuple(terms[i : i + width]) for i in range(max(len(terms) - width + 1, 1))
    } - {()}


def is_similar(a, b, threshold_pct):
    overlap = len(a & b)
    return overlap > 0 and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)


def brute_force(rows, config=SimilarityConfig()):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    sets = [set(map(hash, shingles(row[1], config.width))) for row in rows]
    adjacency = np.zeros((len(rows), len(rows)), bool)
    for a, b in combinations(range(len(rows)), 2):
        adjacency[a, b] = adjacency[b, a] = is_similar(sets[a], sets[b], config.percent)
    return sort_rows(
        (row[0], len(tokens), rows[root][0])
        for row, tokens, root in zip(rows, sets, flood_fill(adjacency))
    )


def make_near_duplicates(rng, num_texts, num_words, max_edits):
    """Generate a base text and variants, each made by randomly editing the base or an earlier variant."""
    texts = [words(rng, num_words)]
    while len(texts) < num_texts:
        text = list(rng.choice([texts[0], rng.choice(texts)]))
        for _ in range(rng.randint(0, max_edits)):
            pos = rng.randrange(len(text) + 1)
            text[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
        texts.append(text)
    return [" ".join(text) for text in texts]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aAÉé \t\x0b\x1c\xa0", max_size=40), min_size=1, max_size=5
    ),
    st.integers(1, 5),
)
def test_hashed_tokens_preserve_shingle_overlap(texts, width):
    actual = [
        set(tokens.tolist())
        for tokens in build_shingle_sets(pa.array(texts, pa.string()), width)
    ]
    expected = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@pytest.mark.parametrize("percent", [30, 75, 90, 100])
def test_sets_at_threshold_share_a_signature_within_size_bounds(percent):
    rng = np.random.default_rng(percent)
    config = SimilarityConfig(percent=percent, pairs_above=10, triples_above=20)
    for _ in range(400):
        overlap = int(2 ** rng.uniform(0, 8))
        tokens = np.sort(
            rng.integers(2**64, size=overlap * 100 // percent, dtype=np.uint64)
        )
        side = rng.permutation(
            np.append(
                np.zeros(overlap),
                1 + (rng.random(len(tokens) - overlap) < rng.random()),
            )
        )
        counts = np.where(
            side == 0,
            rng.integers(rng.integers(2, 25), 30, len(side)),
            rng.integers(1, 25, len(side)),
        )
        a, b = (
            dict(
                zip(
                    *compute_prefix_signatures(
                        tokens[side != n], counts[side != n], config
                    )
                )
            )
            for n in (1, 2)
        )
        assert any(
            a[shared] >= (side != 2).sum() and b[shared] >= (side != 1).sum()
            for shared in a.keys() & b
        )


def test_rare_tokens_are_indexed_individually_and_frequent_tokens_in_combinations():
    tokens = np.sort(
        np.random.default_rng(0).integers(2**64, size=100, dtype=np.uint64)
    )
    for k, count in enumerate([2, 1000, 100_000], 1):
        signatures, _ = compute_prefix_signatures(
            tokens, np.full(100, count), SimilarityConfig()
        )
        sums = {sum(subset) % 2**64 for subset in combinations(tokens.tolist(), k)}
        assert (
            len(signatures) >= 26 and set(signatures.view(np.uint64).tolist()) <= sums
        )


def test_near_duplicate_group_needs_linear_number_of_comparisons(monkeypatch):
    config = SimilarityConfig()
    base_text = " ".join(words(random.Random(1), 100))
    sets = build_shingle_sets(pa.array([f"{base_text} {i}" for i in range(300)]), 5)
    counts = Counter(np.concatenate(sets).tolist())
    rows = []
    for node, tokens in enumerate(sets):
        signatures_and_bounds = compute_prefix_signatures(
            tokens, np.array([counts[token] for token in tokens.tolist()]), config
        )
        postings = [
            {"signature": signature, "reach": max_size}
            for signature, max_size in zip(*signatures_and_bounds)
        ]
        rows.append((node, len(tokens), False, tokens.tobytes(), postings))
    sets = pa.table(
        list(zip(*rows)), ["component", "size", "is_visitor", "tokens", "postings"]
    )
    calls, verify = [], CandidateVerifier._verify
    monkeypatch.setattr(
        CandidateVerifier, "_verify", lambda *args: calls.append(args) or verify(*args)
    )
    assert (
        len(
            list(CandidateVerifier(sets, config, among_residents=True).spanning_links())
        )
        == len(calls)
        == 299
    )


@pytest.mark.parametrize(
    ("rule", "block_bytes", "broadcast_rows"),
    [
        (SimilarityConfig(5, 75, 3, 40), 8000, 10**5),
        (SimilarityConfig(2, 60), 4000, 0),
        (SimilarityConfig(), 4 << 20, 10**5),
    ],
)
def test_groups_match_brute_force(
    spark, limit_broadcasts, rule, block_bytes, broadcast_rows
):
    limit_broadcasts(broadcast_rows)
    rng = random.Random(rule.percent)
    texts = make_near_duplicates(rng, 150, 60, 4) + [
        text
        for n in (1, 4, 6, 12, 25, 300)
        for text in make_near_duplicates(rng, 20, n, 2 + n // 25)
    ]
    base_words = words(rng, 44)
    # Boundary case: 30 of 40 shared shingles meet the 75% threshold; 29 do not.
    texts += [
        " ".join(base_words),
        " ".join(base_words[:34]).upper(),
        " ".join(base_words[11:]),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts)) + edge_case_rows() + [(None, texts[0])]
    groups_df = near_duplicates(documents(spark, rows), rule, block_bytes)
    assert collect_sorted(
        groups_df.select("doc.doc_id", "n_shingles", "first.doc_id")
    ) == brute_force(rows, rule)


def test_similar_pairs_of_distinct_texts_are_emitted_exactly_once(spark):
    rng = random.Random(4)
    config = SimilarityConfig(pairs_above=3, triples_above=40)
    texts = sorted(
        {
            *make_near_duplicates(rng, 200, 70, 3),
            *make_near_duplicates(rng, 40, 260, 9),
            *make_near_duplicates(rng, 30, 9, 1),
        }
    )
    edges_df, members_df = find_similar_pairs(
        documents(spark, list(enumerate(texts))), config, block_bytes=20_000
    )
    node_to_doc = {member.node: member.doc.doc_id for member in members_df.collect()}
    actual = sorted(
        (*sorted((node_to_doc[a], node_to_doc[b])), similarity)
        for a, b, similarity in edges_df.collect()
    )
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    assert actual == [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in pairs
        if is_similar(a, b, 75)
    ]
    assert len(actual) > 500


def test_corpus_matches_brute_force(spark, sample_dir):
    rows = list(read_table(sample_dir, "documents").itertuples(index=False, name=None))
    assert collect_sorted(near_duplicate_groups(spark, sample_dir)) == brute_force(rows)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b c"),
        (1, "A  b c"),
        (1, "A  b c"),
        (None, "a b c"),
        (2, "a b"),
        (4, None),
        (5, None),
        (2, "x"),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert collect_sorted(deduped_df.select("doc_id", "text")) == [
        (1, "A  b c"),
        (2, "a b"),
        (2, "x"),
        (4, None),
        (5, None),
    ]


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
