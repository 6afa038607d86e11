"""Corpus table I/O, and helpers for joining per-document results back to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from cityreach.operators.skew import broadcast_if_small, join_figures, lookup_table
from cityreach.sources.inputs import input_path
from cityreach.sources.scratch import materialize, materialize_with, output_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(input_path(data_dir, name))


def store_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new directory, by default under the shared directory, and read it back."""
    path = output_folder(df.sparkSession, path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_key(docs: DataFrame) -> Column:
    """Build the ``doc`` join key from ``doc_id`` and a text hash, so joins work even with null or duplicate ids."""
    return struct(
        docs["doc_id"].alias("doc_id"), xxhash64(docs["text"]).alias("text_hash")
    ).alias("doc")


def with_row_key(df: DataFrame) -> DataFrame:
    """Add a unique ``row_key`` made of ``doc_id`` and a number that distinguishes rows with the same id.

    Null is treated as a regular id. Only rows with duplicate ids are materialized, which keeps their numbers stable
    across task retries. If there are no duplicates, the only cost is a scan of the ids.
    """

    def add_row_key(subset: DataFrame, row_number: Column) -> DataFrame:
        return subset.select(
            *df.columns,
            struct("doc_id", row_number.cast("long").alias("number")).alias("row_key")
        )

    keyed_rows = df.withColumn("id", struct("doc_id"))
    duplicate_ids, metrics = materialize_with(
        keyed_rows.groupBy("id").count().filter("count > 1"), ids=count("*")
    )
    if not metrics["ids"]:
        return add_row_key(df, lit(0))
    unique_rows, duplicate_rows = (
        join_figures(keyed_rows, duplicate_ids, ["id"], "count", how=how)
        for how in ("left_anti", "left_semi")
    )
    return add_row_key(unique_rows, lit(0)).union(
        materialize(add_row_key(duplicate_rows, monotonically_increasing_id()))
    )


def semi_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose key is in the ``doc`` column of ``doc_keys``."""
    return _filter_by_key(docs, doc_keys, "left_semi")


def anti_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose key is not in the ``doc`` column of ``doc_keys``."""
    return _filter_by_key(docs, doc_keys, "left_anti")


def array_lookup_table(df: DataFrame, array_col: str) -> DataFrame:
    """Like ``lookup_table``, but base the broadcast decision on total array elements instead of row count."""
    materialized_df, metrics = materialize_with(df, elements=F.sum(size(array_col)))
    return broadcast_if_small(materialized_df, metrics["elements"] or 0)


def _filter_by_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    key_lookup = lookup_table(doc_keys.select("doc"))
    return docs.join(key_lookup, document_key(docs) == key_lookup["doc"], how)
