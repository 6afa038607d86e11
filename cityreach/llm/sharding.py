"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on the hash ring. A row goes to the first shard clockwise from its key that still
has capacity. Rows are assigned in parallel passes: each pass fills at least one shard, usually about half of the
open ones, and only the overflow rows are retried in the next pass.
"""

import json
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    from_json,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cityreach.llm.corpus import with_row_key
from cityreach.llm.expressions import null_to_empty
from cityreach.operators.skew import broadcast_if_small, lookup_table
from cityreach.sources.scratch import materialize, materialize_with

_RING_BITS = 62
# Salt the join that flags duplicate keys, so that a hot key is not concentrated in a single task.
_NUM_KEY_SALTS = 1024


def assign_shards(
    rows: DataFrame,
    key: Column,
    shards: int,
    weight: Column | None = None,
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard. Intended for narrow rows.

    A shard accepts rows while its load is below ``1 + slack`` times its even share of the total ``weight``. Weights
    are integers; nulls and values below 1 count as 1. Without weights and slack, shard row counts differ by at most
    one. More slack means that fewer rows move when the number of shards changes.

    Rows with equal keys, including null, share a ring position and are assigned before rows with unique keys, so
    they are split only if such groups alone exceed a shard's capacity. The result does not depend on input order.
    Duplicate rows each get their own slot, and existing ``shard`` or ``slot`` columns are replaced.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    weight = lit(1) if weight is None else greatest(weight, lit(1))
    # The row ID only breaks ties between identical rows, which could not otherwise be split across partitions.
    row_id = monotonically_increasing_id().alias("serial")
    hashed_df, metrics = materialize_with(
        rows.select(
            _row_without_shard_columns(),
            row_id,
            _hash_to_ring(key).alias("place"),
            weight.cast("long").alias("weight"),
        ),
        weight=F.sum("weight"),
    )
    total_weight = metrics["weight"] or 0
    base_capacity, remainder = divmod(
        total_weight + math.ceil(total_weight * slack), shards
    )
    remaining_capacity = [
        base_capacity + (shard < remainder) for shard in range(shards)
    ]
    used_slots = [0] * shards

    pending_df = _flag_unique_positions(hashed_df)
    assigned_dfs = []
    while True:
        open_shards = [
            shard for shard in range(shards) if remaining_capacity[shard] > 0
        ]
        queue_df = _with_queue_offsets(
            _with_next_shard(pending_df, open_shards, virtual_nodes)
        )
        fits = (
            col("weight_ahead") < _long_array_literal(remaining_capacity)[col("shard")]
        )
        slot = col("rows_ahead") + _long_array_literal(used_slots)[col("shard")]
        assigned_dfs.append(
            queue_df.filter(fits).select("row.*", "shard", slot.alias("slot"))
        )
        shard_stats_df = queue_df.groupBy("shard").agg(
            count_if(fits), F.sum(when(fits, col("weight"))), bool_or(~fits)
        )
        has_overflow = False
        for shard, count, load, is_over_capacity in shard_stats_df.collect():
            used_slots[shard] += count
            remaining_capacity[shard] -= load
            has_overflow |= is_over_capacity
        if not has_overflow:
            return reduce(DataFrame.unionByName, assigned_dfs)
        pending_df = queue_df.filter(~fits).select(*pending_df.columns)


def shard_documents(
    docs: DataFrame, shards: int, by_bytes: bool = False, slack: float = 0.0
) -> DataFrame:
    """Shard full documents with ``assign_shards``, keyed by text. Null text is treated as empty.

    Assignment runs on the keys only. The texts are shuffled once, or not at all if the assignments can be broadcast.
    """
    keyed_df = with_row_key(docs.select("doc_id", _row_without_shard_columns()))
    text = null_to_empty("row.text")
    keys_df = keyed_df.select(
        "row_key",
        xxhash64(text).alias("content"),
        (octet_length(text) + 1).alias("size"),
    )
    assignments_df = assign_shards(
        keys_df, col("content"), shards, col("size") if by_bytes else None, slack
    )
    assignments_df = lookup_table(assignments_df.select("row_key", "shard", "slot"))
    return keyed_df.join(assignments_df, "row_key").select("row.*", "shard", "slot")


def build_hash_ring(
    spark: SparkSession, shards: list[int], virtual_nodes: int
) -> DataFrame:
    """Return each virtual node's ring ``point`` and ``shard``. A shard's points are independent of other shards."""
    nodes_df = spark.range(virtual_nodes, numPartitions=1).select(
        "id", explode(_long_array_literal(shards)).alias("shard")
    )
    return nodes_df.select(
        _hash_to_ring(col("shard"), col("id")).alias("point"), col("shard").cast("int")
    )


def _row_without_shard_columns() -> Column:
    return struct("*").dropFields("shard", "slot").alias("row")


def _hash_to_ring(*cols: Column) -> Column:
    return shiftrightunsigned(xxhash64(*cols), 64 - _RING_BITS)


def _long_array_literal(values: list[int]) -> Column:
    return from_json(lit(json.dumps(values)), "array<long>")


def _flag_unique_positions(hashed_df: DataFrame) -> DataFrame:
    """Add ``is_single``, which is true if no other row has the same ring position."""
    salted_df = hashed_df.withColumn(
        "salt", pmod(xxhash64("serial"), lit(_NUM_KEY_SALTS))
    )
    duplicates_df = (
        salted_df.groupBy("place")
        .agg(F.count("*").alias("rows"), collect_set("salt").alias("salts"))
        .filter("rows > 1")
        .select("place", explode("salts").alias("salt"), "rows")
    )
    joined_df = salted_df.join(lookup_table(duplicates_df), ["place", "salt"], "left")
    return joined_df.select(*hashed_df.columns, col("rows").isNull().alias("is_single"))


def _with_next_shard(
    rows: DataFrame, open_shards: list[int], virtual_nodes: int
) -> DataFrame:
    """Add the open ``shard`` that owns the first virtual node at or after each row's ring position.

    The ring is bucketed into about one sector per virtual node, so the range lookup can run as an equi-join.
    """
    num_points = len(open_shards) * virtual_nodes
    shift = _RING_BITS - num_points.bit_length()
    ring_df = build_hash_ring(rows.sparkSession, open_shards, virtual_nodes)
    wraparound_df = ring_df.agg(
        lit(2**_RING_BITS).alias("point"),
        F.min(struct("point", "shard")).shard.alias("shard"),
    )
    ranges_df = (
        ring_df.unionByName(wraparound_df)
        .withColumn(
            "previous", lag("point", default=-1).over(Window.orderBy("point", "shard"))
        )
        .withColumn(
            "sector",
            explode(
                sequence(shiftright("previous", shift), shiftright("point", shift))
            ),
        )
    )
    join_condition = (shiftright("place", shift) == col("sector")) & expr(
        "previous < place AND place <= point"
    )
    return rows.join(
        broadcast_if_small(ranges_df, 3 * num_points), join_condition
    ).select(*rows.columns, "shard")


def _with_queue_offsets(rows: DataFrame) -> DataFrame:
    """Add ``rows_ahead`` and ``weight_ahead``: per-shard prefix sums, computed over balanced range partitions."""
    sort_cols = ["is_single", "ticket", "row", "serial"]
    partitioned_df = materialize(
        rows.withColumn("ticket", xxhash64("place"))
        .repartitionByRange("shard", *sort_cols)
        .withColumn("slice", spark_partition_id())
    )
    shard_window = Window.partitionBy("shard").orderBy("slice")
    offsets_df = (
        partitioned_df.groupBy("shard", "slice")
        .agg(F.count("*").alias("rows"), F.sum("weight").alias("weight"))
        .select(
            "shard",
            "slice",
            (F.sum("rows").over(shard_window) - col("rows")).alias("earlier_rows"),
            (F.sum("weight").over(shard_window) - col("weight")).alias(
                "earlier_weight"
            ),
        )
    )
    slice_window = Window.partitionBy("shard", "slice").orderBy(*sort_cols)
    cumulative_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return materialize(
        partitioned_df.join(offsets_df, ["shard", "slice"]).select(
            *rows.columns,
            (col("earlier_rows") + row_number().over(slice_window) - 1).alias(
                "rows_ahead"
            ),
            (
                col("earlier_weight")
                + F.sum("weight").over(cumulative_window)
                - col("weight")
            ).alias("weight_ahead"),
        )
    )
