"""Tests for ranking, sampling and salting groups that may be too large for a single task."""

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql.functions import col, desc, expr, lit

from cityreach.operators.ranking import (
    compute_running_totals,
    sample_groups,
    with_lead_value,
)
from cityreach.operators.skew import join_figures, lookup_table, salt, salt_groups
from tests.support import assert_same_rows, frame


def test_running_totals_across_many_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "key": rng.choice([1, 1, 1, 2, 3], 500),
            "value": rng.integers(0, 60, 500).clip(20) / 2,
        }
    )

    expected = [
        (
            key,
            value,
            count,
            (pdf.key == key).sum(),
            ((pdf.key == key) & (pdf.value < value)).sum(),
        )
        + (len(pdf), (pdf.value < value).sum())
        for (key, value), count in pdf.value_counts().items()
    ]
    totals = compute_running_totals(
        session.createDataFrame(pdf),
        "value",
        {"n": lit(1)},
        {"key": ["key"], "all": []},
    )
    assert_same_rows(
        totals.select(
            "key", "value", "n", "key_n", "key_n_below", "all_n", "all_n_below"
        ),
        expected,
    )


def test_lead_value_across_block_boundaries(spark):
    rows = [
        (1, -70_000, "a"),
        (1, 65_534, "b"),
        (1, 65_535, None),
        (1, 65_536, "c"),
        (1, 2**31 - 1, "d"),
        (2, 5, "e"),
    ]
    df = spark.createDataFrame(rows, "key int, position int, text string")
    for descending, lead_values in (
        (False, ["b", None, "c", "d", None, None]),
        (True, [None, "a", "b", None, "c", None]),
    ):
        actual = with_lead_value(
            df, ["key"], "position", col("text"), "other", descending
        )
        assert_same_rows(
            actual, [(*row, lead_value) for row, lead_value in zip(rows, lead_values)]
        )


def test_group_samples_are_exact_size_uniform_and_order_independent(spark):
    df = spark.range(6003).selectExpr("id", "IF(id < 6000, 'large', 'small') AS key")
    sample = frame(sample_groups(df, ["key"], "id", 600))
    assert Counter(zip(sample.key, sample.group_size)) == {
        ("large", 6000): 600,
        ("small", 3): 3,
    }
    assert sample.id.is_unique
    assert np.histogram(sample.id, bins=3, range=(0, 5999))[0].min() > 160
    assert_same_rows(
        sample_groups(df.orderBy(desc("id")).repartition(3), ["key"], "id", 600), sample
    )


def test_only_large_groups_are_salted(spark):
    df = spark.range(1005).selectExpr("id", "id < 1000 AS is_hot")
    bucket_sizes = frame(salt_groups(df, ["is_hot"], "id", 100)).value_counts(
        ["is_hot", "part"]
    )
    assert bucket_sizes[False].to_dict() == {0: 5}
    assert len(bucket_sizes[True]) == 10 and bucket_sizes[True].max() < 150


def test_salted_join_matches_each_pair_exactly_once(spark):
    left = spark.range(60).selectExpr("id AS a", "least(id, 2) AS key")
    right = spark.range(6).selectExpr("id AS b", "id % 3 AS key")
    salted_left, replicated_right = salt(
        left, right, spark.createDataFrame([(2, 5)], "key bigint, parts bigint")
    )
    assert salted_left.select("part").distinct().count() == 5
    assert_same_rows(
        salted_left.join(replicated_right, ["key", "part"]).drop("part"),
        left.join(right, "key"),
    )


def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, capsys, limit_broadcasts
):
    for max_rows, strategy in ((10, "BroadcastHashJoin"), (9, "SortMergeJoin")):
        limit_broadcasts(max_rows)
        spark.range(100).join(lookup_table(spark.range(10)), "id").explain()
        assert strategy in capsys.readouterr().out


def test_salted_join_attaches_group_aggregates_to_each_row_once(
    spark, capsys, limit_broadcasts
):
    limit_broadcasts(1)
    skewed_df = spark.range(900).withColumn("key", expr("IF(id < 300, -1, id DIV 2)"))
    joined = join_figures(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "count", rows_per_task=10
    )
    assert_same_rows(
        joined.select("id", "count"),
        [(row_id, 300 if row_id < 300 else 2) for row_id in range(900)],
    )
    joined.explain()
    assert re.search(r"SortMergeJoin \[key#\d+L, salt#", capsys.readouterr().out)
