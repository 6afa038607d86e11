"""Tests for skewed joins in which one hot key accounts for a third of all rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, create_map, spark_partition_id, when

from cityreach.operators.skew import join_figures


@pytest.fixture
def members(spark):
    """Return a skewed DataFrame with identical rows in group 0 and a map column, which Spark cannot hash."""
    group_key = when(col("id") % 3 > 0, col("id")).otherwise(0)
    return spark.range(900, numPartitions=30).select(
        group_key.alias("group"), create_map(group_key, group_key).alias("tags")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(members, limit_broadcasts, how):
    limit_broadcasts(10)
    group_counts = members.filter("group < 450").groupBy("group").count()
    salted = join_figures(
        members, group_counts, ["group"], "count", rows_per_task=10, how=how
    )
    assert Counter(map(repr, salted.collect())) == Counter(
        map(repr, members.join(group_counts, "group", how).collect())
    )


def test_salted_join_spreads_identical_rows_across_partitions(
    members, limit_broadcasts, uncoalesced
):
    limit_broadcasts(10)
    joined = join_figures(
        members, members.groupBy("group").count(), ["group"], "count", rows_per_task=10
    )
    rows_per_partition = Counter(
        partition_id
        for group, partition_id in joined.select(
            "group", spark_partition_id()
        ).collect()
        if group == 0
    )
    assert rows_per_partition.total() == 300 and max(rows_per_partition.values()) <= 150
