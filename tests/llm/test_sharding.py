"""Test consistent hashing against a row-by-row ring traversal, plus load balance and data movement bounds."""

import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import col, shiftrightunsigned, when, xxhash64

from cityreach.llm.queries import document_shards
from cityreach.llm.sharding import assign_shards, build_hash_ring, shard_documents
from tests.llm.support import documents, edge_case_rows, collect_sorted
from tests.support import read_table


def assert_contiguous_slots(assignments):
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_manifest_is_balanced_and_colocates_duplicate_texts(spark, sample_dir):
    manifest = (
        document_shards(spark, sample_dir)
        .toPandas()
        .merge(read_table(sample_dir, "documents"))
    )
    assert Counter(manifest.shard) == dict.fromkeys(range(8), 125)
    assert_contiguous_slots(manifest)
    assert manifest.groupby("text").shard.nunique().max() == 1
    assert manifest["size"].tolist() == [
        len(text.encode()) + 1 for text in manifest.text
    ]
    assert manifest.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in manifest.text
    ]


def test_ring_traversal_skips_only_full_shards(spark):
    df = spark.range(600).withColumn("place", shiftrightunsigned(xxhash64("id"), 2))
    assignments = assign_shards(df, col("id"), 6, slack=0.1, virtual_nodes=3).collect()
    ring = sorted(map(tuple, build_hash_ring(spark, list(range(6)), 3).collect()))
    loads = Counter(row.shard for row in assignments)
    skip_count = 0
    for row in assignments:
        ring_index = bisect_left(ring, (row.place,))
        while (shard := ring[ring_index % len(ring)][1]) != row.shard:
            assert loads[shard] == 110
            ring_index = ring_index + 1
            skip_count = skip_count + 1
    assert skip_count > 0 and max(loads.values()) == 110 and len(assignments) == 600


def test_adding_a_shard_reassigns_few_rows(spark):
    df = spark.range(9000)
    before, after = (
        dict(assign_shards(df, col("id"), n, slack=0.1).drop("slot").collect())
        for n in (8, 9)
    )
    destinations = [
        after[row_id] for row_id in before if before[row_id] != after[row_id]
    ]
    assert len(destinations) < 0.15 * 9000 and destinations.count(8) > 0.85 * len(
        destinations
    )


def test_hot_key_assignment_is_balanced_and_order_independent(spark):
    df = spark.range(1001)
    key = when(col("id") % 3 > 0, col("id"))
    sharded_df = assign_shards(df, key, 4)
    assert sorted(Counter(sharded_df.toPandas().shard).values()) == [250, 250, 250, 251]
    assert_contiguous_slots(sharded_df.toPandas())
    assert collect_sorted(sharded_df) == collect_sorted(
        assign_shards(df.repartition(7), key, 4)
    )


def test_weighted_load_exceeds_mean_by_less_than_max_row_weight(spark):
    df = spark.range(900).withColumn("bytes", col("id") % 50 + 1)
    assignments = assign_shards(df, col("id"), 3, col("bytes")).toPandas()
    assert (
        assignments.groupby("shard").bytes.sum().max()
        < assignments.bytes.sum() / 3 + 50
    )


def test_edge_case_documents_each_get_one_slot(spark):
    docs_df = documents(spark, edge_case_rows())
    assignments = shard_documents(docs_df, 5)
    assert collect_sorted(assignments.drop("shard", "slot")) == collect_sorted(
        docs_df.drop("shard", "slot")
    )
    assignments = assignments.select("shard", "slot").toPandas()
    assert sorted(Counter(assignments.shard).values()) == [2, 2, 2, 3, 3]
    assert_contiguous_slots(assignments)


def test_fewer_rows_than_shards(spark):
    assert shard_documents(documents(spark, []), 8, by_bytes=True).collect() == []
    assert collect_sorted(assign_shards(spark.range(1), col("id"), 8)) == [(0, 0, 0)]
    with pytest.raises(ValueError):
        assign_shards(spark.range(1), col("id"), 0)
