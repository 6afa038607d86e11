"""Skew-resistant exact deduplication that compares full texts to rule out hash collisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cityreach.llm.expressions import null_to_empty
from cityreach.operators.skew import broadcast_if_small, find_hot_keys
from cityreach.sources.scratch import materialize_with

TextFunction = Callable[[Column], Column]

# Limit the salts each task uses per text so that partial aggregation still combines duplicates before the shuffle.
_SALTS_PER_TASK = 16


def sha256(text: Column) -> Column:
    return sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: TextFunction | None = None,
    digest: TextFunction = sha256,
    rows_per_salt: int = 2000,
) -> DataFrame:
    """Return each ``doc_id`` with its duplicate group's ``keep_id`` and ``group_size``, a ``kept`` flag and ``digest``.

    Texts are duplicates if they are identical after ``normalise``; null is treated as empty. Each group keeps its
    largest id, with null ids ranked lowest. Identical rows all count towards the group size, and at most one is kept.

    Aggregation runs in three stages, each with the full text in its grouping key: per task, per salted digest, then
    across salts. A digest gets one salt per ``rows_per_salt`` rows, so each id list is roughly that long or bounded
    by one task's input, even if every input row is identical. Most digests have only one salt, so their texts are
    shuffled once and skip the final stage.
    """
    text = null_to_empty(docs["text"])
    rows = docs.select("doc_id", (normalise(text) if normalise else text).alias("text"))
    rows = rows.withColumn("digest", digest(col("text")))
    hot_keys = find_hot_keys(
        rows.groupBy("digest").count(), ["digest"], "count", rows_per_salt
    )
    salt_hash = xxhash64(
        spark_partition_id(), pmod(xxhash64("doc_id"), lit(_SALTS_PER_TASK))
    )
    salted_rows = rows.withColumn("origin", salt_hash).join(hot_keys, "digest", "left")
    salted_rows = salted_rows.withColumn("salt", pmod("origin", "parts"))

    # Spark's partial aggregation provides the per-task stage. The struct stops collect_list from dropping null ids.
    is_salted = col("salt").isNotNull()
    groups, metrics = materialize_with(
        salted_rows.groupBy("digest", "salt", "text")
        .agg(
            sort_array(collect_list(struct("doc_id")), asc=False).doc_id.alias(
                "members"
            )
        )
        .withColumns(
            {
                "text": when(is_salted, col("text")),
                "group": monotonically_increasing_id(),
            }
        ),
        salted=count_if(is_salted),
    )
    # A duplicated row can rank first in several salts, so include the group id as a tiebreaker.
    canonical_doc = struct(col("members")[0].alias("id"), "group")
    group_size = size("members").cast("long")
    merged_groups = (
        groups.filter(is_salted)
        .groupBy("digest", "text")
        .agg(
            F.max(canonical_doc).alias("winner"),
            F.sum(group_size).alias("size"),
            collect_list("group").alias("groups"),
        )
        .select(explode("groups").alias("group"), "winner", "size")
    )
    is_kept = (col("place") == 0) & (col("group") == col("winner.group"))
    return (
        groups.join(
            broadcast_if_small(merged_groups, metrics["salted"]), "group", "left"
        )
        .withColumns(
            {
                "winner": coalesce("winner", canonical_doc),
                "group_size": coalesce("size", group_size),
            }
        )
        .select(
            "winner",
            "group",
            "group_size",
            "digest",
            posexplode("members").alias("place", "doc_id"),
        )
        .select(
            "doc_id",
            col("winner.id").alias("keep_id"),
            "group_size",
            is_kept.alias("kept"),
            "digest",
        )
    )
