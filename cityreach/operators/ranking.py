"""Ordered operations on groups that are too large for one task: top-k, lead, running totals and sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    floor,
    lead,
    lit,
    log2,
    row_number,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cityreach.operators.skew import lookup_table
from cityreach.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    For ``k`` below 1000, Spark applies the group limit before the shuffle, so hot keys do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def first_row_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, group_cols, order_by, 1).drop("rank")


def with_lead_value(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value: Column,
    output_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add ``output_col``: the ``value`` of the next row in the group, ordered by ``order_col``.

    ``order_col`` must be a 32-bit integer that is unique within the group. ``lead`` runs in two stages, over the
    low and the high 16 bits, so no window partition holds more than 65,536 rows.
    """
    sort_direction = desc if descending else asc
    block_key = [*group_cols, "block"]
    # Wrap the value in a struct to distinguish a null value from a missing row.
    blocked_df = df.withColumns(
        {"block": shiftright(order_col, 16), "own": struct(value.alias("value"))}
    )
    next_block = (
        first_row_per_group(
            blocked_df.select(*block_key, order_col, "own"),
            block_key,
            [sort_direction(order_col)],
        )
        .select(
            *block_key,
            lead("own")
            .over(Window.partitionBy(*group_cols).orderBy(sort_direction("block")))
            .alias("beyond"),
        )
        .filter("beyond IS NOT NULL")
    )
    next_row = lead("own").over(
        Window.partitionBy(*block_key).orderBy(sort_direction(order_col))
    )
    return blocked_df.join(next_block, block_key, "left").select(
        *df.columns, coalesce(next_row, "beyond").value.alias(output_col)
    )


def compute_running_totals(
    df: DataFrame,
    value_col: str,
    weights: dict[str, Column],
    scopes: dict[str, Sequence[str]],
) -> DataFrame:
    """Sum the named weights per group and distinct value, and add running totals for each scope.

    A scope is a named list of grouping columns, empty for a global total. It adds ``<scope>_<weight>``, the group
    total, and ``<scope>_<weight>_below``, the total over the group's strictly smaller values.

    The values are range-partitioned into slices. Cumulative sums are computed within each slice and then offset by
    the totals of the preceding slices, so no task sorts a whole group.
    """
    keys = list(dict.fromkeys(key for scope in scopes.values() for key in scope))
    shared_keys = [
        key for key in keys if all(key in scope for scope in scopes.values())
    ]
    value_totals = materialize(
        df.groupBy(*keys, value_col)
        .agg(*(F.sum(column).alias(weight) for weight, column in weights.items()))
        .repartitionByRange(*shared_keys, value_col)
        .withColumn("slice", spark_partition_id())
    )
    running_totals = value_totals.repartition("slice", *shared_keys)
    for name, scope in scopes.items():
        slice_key = [*scope, "slice"]
        group_window = Window.partitionBy(*scope)
        running_window = Window.partitionBy(*slice_key).orderBy(value_col)
        peer_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
        offsets, below_exprs = [], {}
        for weight in weights:
            total = F.sum(weight)
            below_col = f"{name}_{weight}_below"
            offsets.append(total.over(group_window).alias(f"{name}_{weight}"))
            offsets.append(
                (total.over(group_window.orderBy("slice")) - col(weight)).alias(
                    below_col
                )
            )
            below_exprs[below_col] = (
                col(below_col) + total.over(running_window) - total.over(peer_window)
            )
        slice_totals = value_totals.groupBy(*slice_key).agg(
            *(F.sum(weight).alias(weight) for weight in weights)
        )
        running_totals = running_totals.join(
            lookup_table(slice_totals.select(*slice_key, *offsets)), slice_key
        ).withColumns(below_exprs)
    return running_totals.drop("slice")


def sample_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    row_id: str,
    sample_size: int,
    seed: int = 0,
) -> DataFrame:
    """Uniformly sample exactly ``sample_size`` rows per group and add ``group_size``. Smaller groups are kept whole.

    The rows with the smallest hashes of ``row_id`` are selected, so row order does not matter. A histogram of hash
    magnitudes first finds a threshold that leaves about twice the sample size, and only those rows are sorted.
    """
    row_hash = shiftrightunsigned(xxhash64(lit(seed), row_id), 1)
    hashed_df = df.withColumn("ticket", row_hash).withColumn(
        "magnitude", floor(log2(col("ticket") + 1.0))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("magnitude")
    ) - col("count")
    thresholds = (
        hashed_df.groupBy(*group_cols, "magnitude")
        .count()
        .withColumn("needed", when(preceding_count < sample_size, col("magnitude")))
        .groupBy(*group_cols)
        .agg(F.max("needed").alias("cut"), F.sum("count").alias("group_size"))
    )
    candidates = hashed_df.join(lookup_table(thresholds), list(group_cols)).filter(
        "magnitude <= cut"
    )
    return top_k_per_group(
        candidates, group_cols, ["ticket", row_id], sample_size
    ).select(*df.columns, "group_size")
