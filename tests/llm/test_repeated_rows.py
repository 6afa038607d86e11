"""Test skew handling: identical rows (including id) that form a third of the corpus must be spread across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from cityreach.llm import sharding
from cityreach.llm.corpus import with_row_key
from cityreach.llm.similarity import join
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    edge_case_rows,
    random_text,
    create_df,
    collect_sorted,
)


@pytest.fixture(params=[7000, None])
def rows(request):
    rng = random.Random(1)
    return [(doc_id, random_text(rng, 30)) for doc_id in range(400)] + [
        (request.param, random_text(rng, 30))
    ] * 200


def spy_on_results(monkeypatch, module, func_name):
    """Patch a module function with a spy and return the list that records its return values."""
    original_func = getattr(module, func_name)
    results = []

    def spy(*args):
        results.append(original_func(*args))
        return results[-1]

    monkeypatch.setattr(module, func_name, spy)
    return results


def test_row_keys_are_unique_and_stable(spark):
    docs = create_df(spark, DOCUMENT_SCHEMA, edge_case_rows()).repartition(3)
    keyed_df = with_row_key(docs)
    assert collect_sorted(keyed_df.drop("row_key")) == collect_sorted(docs)
    assert keyed_df.select("row_key").distinct().count() == len(edge_case_rows())
    assert collect_sorted(keyed_df) == collect_sorted(keyed_df.coalesce(1))


def test_similarity_join_distributes_duplicates_across_blocks(spark, monkeypatch, rows):
    stored_dfs = spy_on_results(monkeypatch, join, "store_table")
    groups_df = join.near_duplicates(documents(spark, rows), block_bytes=20_000).select(
        "doc.doc_id", "first.doc_id"
    )
    assert Counter(collect_sorted(groups_df)) == Counter(
        (doc_id, doc_id) for doc_id, _ in rows
    )
    assert stored_dfs[0].agg(F.max(size("doc_ids"))).first()[0] < 100


def test_sharding_distributes_duplicates_across_slices(spark, monkeypatch, uncoalesced):
    materialized_dfs = spy_on_results(monkeypatch, sharding, "materialize")
    sharded_df = sharding.assign_shards(
        spark.range(400).select(lit(1).alias("id")), col("id"), 1
    )
    assert sorted(row.slot for row in sharded_df.collect()) == list(range(400))
    assert (
        max(Counter(row.slice for row in materialized_dfs[0].collect()).values()) < 200
    )


def test_assigns_unique_slots_to_duplicate_documents(spark, rows):
    sharded_rows = sharding.shard_documents(documents(spark, rows), 2).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert {(row.shard, row.slot) for row in sharded_rows} == {
        (shard, slot) for shard in (0, 1) for slot in range(300)
    }
