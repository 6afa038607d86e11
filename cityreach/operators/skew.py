"""Joins and groupings that handle data skew, where one key has a large share of all rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from cityreach.sources.scratch import materialize_with

# Session config key for the maximum number of narrow rows that may be broadcast.
BROADCAST_ROWS = "spark.cityreach.broadcastRows"


def can_broadcast(spark: SparkSession, row_count: float) -> bool:
    return row_count <= int(spark.conf.get(BROADCAST_ROWS, "500000"))


def lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a narrow table with one row per key for use as the lookup side of a join.

    Rows are counted during the write. A small table is broadcast to avoid shuffling the other side. A larger one
    is read back for a plain shuffle join, in which adaptive query execution splits skewed partitions.
    """
    materialized, metrics = materialize_with(df, rows=count("*"))
    return broadcast_if_small(materialized, metrics["rows"])


def broadcast_if_small(
    df: DataFrame, row_count: float, max_rows: int | None = None
) -> DataFrame:
    """Hint a broadcast join for a narrow table if ``row_count`` is within the limit, otherwise a sort-merge join.

    ``max_rows`` overrides the session's limit.
    """
    is_small = (
        can_broadcast(df.sparkSession, row_count)
        if max_rows is None
        else row_count <= max_rows
    )
    return df.hint("broadcast" if is_small else "merge")


def join_figures(
    members: DataFrame,
    figures: DataFrame,
    keys: Sequence[str],
    size: str,
    rows_per_task: int = 1_000_000,
    how: str = "inner",
) -> DataFrame:
    """Join ``members`` to ``figures``, a narrow table of per-group aggregates with the member count in ``size``.

    The table is broadcast if it is small. Otherwise its hot keys are salted, so no task gets a whole large group.
    The salt is the member's input partition id, which spreads even identical rows and is stable across retries.
    ``how`` is "inner" or one of the left joins.
    """
    figures, metrics = materialize_with(figures, rows=count("*"))
    if can_broadcast(figures.sparkSession, metrics["rows"]):
        return members.join(broadcast(figures), list(keys), how)
    hot_keys = find_hot_keys(figures, keys, size, rows_per_task)
    members, figures = salt(members, figures, hot_keys, "salt", by=spark_partition_id())
    return members.join(figures.hint("merge"), [*keys, "salt"], how).drop("salt")


def task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return a task count sized by rows rather than bytes, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(row_count / rows_per_task / cores))


def repartition_small_scan(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan that would leave most cores idle during costly per-row work. Larger scans are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *partition_cols)
        if 2 * df.rdd.getNumPartitions() <= cores
        else df
    )


def find_hot_keys(
    counts: DataFrame, keys: Sequence[str], count_col: str, size: int
) -> DataFrame:
    """Return a lookup table of keys whose ``count_col`` exceeds ``size``, with their salt bucket count in ``parts``."""
    return lookup_table(
        counts.filter(col(count_col) > size).select(
            *keys, ceil(col(count_col) / size).alias("parts")
        )
    )


def salt_groups(
    df: DataFrame, keys: Sequence[str], row_id: str, size: int
) -> DataFrame:
    """Add the salt ``part``, hashing ``row_id`` to split each group into buckets of about ``size`` rows or fewer."""
    hot_keys = find_hot_keys(df.groupBy(*keys).count(), keys, "count", size)
    return df.join(hot_keys, list(keys), "left").select(
        *df.columns, _salt_bucket(xxhash64(row_id)).alias("part")
    )


def salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    hot_keys: DataFrame,
    salt_col: str = "part",
    by: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add the extra join key ``salt_col`` to both sides of a join to spread ``hot_keys`` over many tasks.

    Each ``skewed_df`` row goes to one salt bucket of its key and each ``replicated_df`` row to all of them, so every
    pair still matches exactly once. The integer column ``by`` selects the bucket and defaults to a hash of the row.
    """
    keys = hot_keys.drop("parts").columns
    by = xxhash64(*skewed_df.columns) if by is None else by
    all_buckets = explode(sequence(lit(0), coalesce("parts", lit(1)) - 1))
    return (
        skewed_df.join(hot_keys, keys, "left").select(
            *skewed_df.columns, _salt_bucket(by).alias(salt_col)
        ),
        replicated_df.join(hot_keys, keys, "left").select(
            *replicated_df.columns, all_buckets.alias(salt_col)
        ),
    )


def _salt_bucket(value: Column) -> Column:
    return pmod(value, coalesce("parts", lit(1)))
