"""Test that raking meets the target marginals and that samples follow their inclusion probabilities."""

import random

import numpy as np
import pytest

from cityreach.llm.corpus import semi_join_documents
from cityreach.llm.mixing import BALANCED_TARGETS, sample_to_targets, sample_documents
from cityreach.llm.queries import balanced_mix
from cityreach.llm.topics import profile_documents
from tests.llm.support import documents, edge_case_rows, create_df, collect_sorted

ROW_SCHEMA = "id long, source string, lang string, topic string, n_tokens long"


def skewed_rows(num_rows=6000):
    rng = random.Random(1)
    for row_id in range(num_rows):
        source = rng.choices("abc", [6, 3, 1])[0]
        lang = rng.choices("xy", [4, 1] if source == "a" else [1, 1])[0]
        yield row_id, source, lang, rng.choices("pq", [2, 1])[0], rng.randint(
            1, 200 if lang == "x" else 100
        )


def expected_tokens(mixture, dimension):
    return (mixture.probability * mixture.n_tokens).groupby(mixture[dimension]).sum()


def test_expected_and_sampled_tokens_meet_all_marginals(spark):
    targets = {
        "source": {"a": 2, "b": 2, "c": 1, "absent": 9},
        "lang": 0.0,
        "topic": {"p": 0.4, "q": 0.6},
    }
    mixture = sample_to_targets(
        create_df(spark, ROW_SCHEMA, list(skewed_rows())), "id", targets, 0.35
    ).toPandas()
    token_budget = 0.35 * mixture.n_tokens.sum()
    assert mixture.probability.max() == 1
    for dimension, shares in {
        "source": [0.4, 0.4, 0.2],
        "lang": [0.5, 0.5],
        "topic": [0.4, 0.6],
    }.items():
        np.testing.assert_allclose(
            expected_tokens(mixture, dimension) / token_budget, shares, atol=1e-4
        )
        np.testing.assert_allclose(
            mixture[mixture.selected].groupby(dimension).n_tokens.sum() / token_budget,
            shares,
            atol=0.03,
        )


def test_join_based_raking_matches_single_task_regardless_of_row_order(spark):
    df = create_df(spark, ROW_SCHEMA, list(skewed_rows(500)))
    single_task_result = (
        sample_to_targets(df, "id", max_sweeps=2).orderBy("id").toPandas()
    )
    join_result = (
        sample_to_targets(df.repartition(5), "id", max_sweeps=2, cells_per_task=1)
        .orderBy("id")
        .toPandas()
    )
    np.testing.assert_allclose(single_task_result.probability, join_result.probability)
    assert single_task_result.selected.equals(join_result.selected)


def test_fully_samples_rare_category_and_excludes_categories_without_targets(
    spark, caplog
):
    rows = [
        (1, "big", None, None, 890),
        (2, "tiny", None, None, 10),
        (3, "other", None, None, 100),
        (4, None),
    ]
    mixture = (
        sample_to_targets(
            create_df(spark, ROW_SCHEMA, rows), "id", {"source": {"big": 1, "tiny": 1}}
        )
        .orderBy("id")
        .toPandas()
    )
    np.testing.assert_allclose(mixture.probability, [250 / 890, 1, 0, 0])
    assert "cannot all be met" in caplog.text


def test_rakes_corpus_to_temperature_scaled_shares(spark, large_dir):
    mixture = balanced_mix(spark, large_dir).toPandas()
    assert sorted(mixture.doc_id) == list(range(10_000))
    for dimension, exponent in BALANCED_TARGETS.items():
        weights = mixture.groupby(dimension).n_tokens.sum() ** exponent
        target_tokens = weights / weights.sum() * mixture.n_tokens.sum() / 2
        np.testing.assert_allclose(
            expected_tokens(mixture, dimension), target_tokens, rtol=1e-3
        )


def test_assigns_topic_with_most_keyword_matches(spark):
    # The email address is synthetic.
    texts = [
        "The Server's API, no warranty",
        "write to\tnobody@example.org ",
        "licence phone",
        "rapid",
        None,
    ]
    profiles_df = profile_documents(documents(spark, list(enumerate(texts)))).select(
        "doc.doc_id", "topic", "n_tokens"
    )
    expected = [
        ("technical", 5),
        ("contact", 3),
        ("legal", 2),
        ("general", 1),
        ("general", 0),
    ]
    assert [row[1:] for row in collect_sorted(profiles_df)] == expected


def test_handles_edge_case_rows_and_empty_tables(spark):
    mixture = sample_to_targets(
        profile_documents(documents(spark, edge_case_rows())), "doc"
    ).collect()
    assert len(mixture) == len(edge_case_rows()) and all(
        0 <= row.probability <= 1 for row in mixture
    )
    assert len({row.selected for row in mixture if row.doc.doc_id == -5}) == 1
    assert (
        sample_to_targets(profile_documents(documents(spark, [])), "doc").collect()
        == []
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_document_sampling_matches_profile_sampling(
    spark, limit_broadcasts, broadcast_rows
):
    docs = documents(
        spark,
        edge_case_rows() + [(n, "word " * n, "aa", "hhhab"[n % 5]) for n in range(60)],
    )
    expected = collect_sorted(
        semi_join_documents(
            docs, sample_to_targets(profile_documents(docs), "doc").where("selected")
        )
    )
    limit_broadcasts(broadcast_rows)
    assert (
        collect_sorted(sample_documents(docs)) == expected
        and 0 < len(expected) < docs.count()
    )


def test_texts_are_not_shuffled_above_broadcast_threshold(
    spark, limit_broadcasts, capsys
):
    limit_broadcasts(10)
    docs = spark.range(500).selectExpr(
        "id AS doc_id", "'text ' || id AS text", "'aa' AS lang", "hex(id % 3) AS source"
    )
    sample_documents(docs).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
