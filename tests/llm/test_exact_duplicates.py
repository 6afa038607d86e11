"""Test exact deduplication against a dictionary-based reference implementation."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import length, lower

from cityreach.llm.exact_duplicates import find_exact_duplicates, sha256
from tests.llm.support import documents, sort_rows, edge_case_rows, collect_sorted


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0


@pytest.mark.parametrize(
    "digest", [sha256, lambda text: length(text) % 2], ids=["sha256", "colliding"]
)
@pytest.mark.parametrize("rows_per_salt", [7, 2000])
def test_groups_only_identical_texts(spark, digest, rows_per_salt):
    rows = edge_case_rows() + [
        (n, "hot" if n % 3 == 0 else f"text {n % 50}") for n in range(300)
    ]
    rows += [(297, "hot"), (None, "hot"), (400, "Hot"), (401, "hot ")]
    result_df = find_exact_duplicates(
        documents(spark, rows), digest=digest, rows_per_salt=rows_per_salt
    )
    assert collect_sorted(result_df.drop("digest")) == sort_rows(brute_force(rows))


@pytest.mark.parametrize(
    "doc_id", ["id", "7L"], ids=["distinct ids", "one row repeated"]
)
def test_hot_key_is_partially_aggregated_into_bounded_groups(
    spark, monkeypatch, doc_id
):
    docs = spark.range(8000, numPartitions=4).selectExpr(
        f"{doc_id} AS doc_id", "'hot' AS text"
    )
    checkpointed_dfs = []
    original_checkpoint = type(docs).checkpoint
    monkeypatch.setattr(
        type(docs),
        "checkpoint",
        lambda df: checkpointed_dfs.append(original_checkpoint(df))
        or checkpointed_dfs[-1],
    )
    result_df = find_exact_duplicates(docs, rows_per_salt=10)
    assert collect_sorted(result_df.groupBy("group_size", "kept").count()) == [
        (8000, False, 7999),
        (8000, True, 1),
    ]
    group_sizes = [len(group.members) for group in checkpointed_dfs[-1].collect()]
    assert len(group_sizes) <= 64 and max(group_sizes) <= 2000


def test_normalises_texts_before_deduplication(spark):
    result_df = find_exact_duplicates(
        documents(spark, [(1, "A"), (2, "a"), (3, "b")]), lower
    )
    assert collect_sorted(result_df.drop("digest")) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
    ]


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
