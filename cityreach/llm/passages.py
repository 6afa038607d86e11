"""Passage-level deduplication within and across documents, using digests of content-defined chunks."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    rank,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cityreach.llm.batches import byte_lengths, iter_sub_batches, mark_run_starts
from cityreach.llm.chunking import build_chunk_runs, split_into_chunks
from cityreach.llm.corpus import document_key, array_lookup_table
from cityreach.llm.expressions import strip_spans
from cityreach.operators.skew import repartition_small_scan

_CHUNK_RUN_SCHEMA = (
    "doc_id long, text_hash long, start int, end int, digest long, is_repeat boolean"
)


def find_repeated_spans(
    docs: DataFrame, chunk_words: int = 10, min_words: int = 24
) -> DataFrame:
    """Return the byte spans (``doc``, ``start``, ``end``) of duplicate chunks, merging adjacent or overlapping spans.

    A chunk is a duplicate if it is part of a run of at least ``min_words`` words whose digest sequence occurs earlier,
    ordered by ``doc_id`` (nulls first) and then position. A single matching digest is not enough, since most short
    phrases appear somewhere in a large corpus. Copies of a passage can be chunked differently in the
    ``2 * chunk_words + 7`` words at its ends, so the defaults find every repeated passage longer than 50 words. Rows
    with the same ID and text count as one document. Null or empty text yields no spans.

    Duplicates within an Arrow batch are flagged locally and salted to avoid skew, so a very frequent run sends only
    one row per batch to the task that finds its first occurrence.
    """
    if chunk_words < 1 or min_words < 1:
        raise ValueError("chunk_words and min_words must be positive")
    key_cols = ["doc_id", "text_hash"]
    texts = repartition_small_scan(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id"
    )
    # Sort so that a batch's first run for each digest is its earliest, and task retries produce the same batches.
    texts = texts.withColumn("text_hash", xxhash64("text")).sortWithinPartitions(
        *key_cols
    )
    runs = texts.mapInArrow(
        partial(_chunk_batches, chunk_words, min_words), _CHUNK_RUN_SCHEMA
    )
    salt = when(col("is_repeat"), col("text_hash").bitwiseXOR(xxhash64("doc_id")))
    occurrence = rank().over(
        Window.partitionBy("digest", salt).orderBy(*key_cols, "start")
    )
    duplicates = runs.withColumn("occurrence", occurrence).filter(
        "is_repeat OR occurrence > 1"
    )

    doc_window = Window.partitionBy(*key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.select(
            *key_cols,
            "start",
            "end",
            (col("start") > prev_max_end).alias("follows_gap")
        )
        .withColumn("span", count_if("follows_gap").over(doc_window))
        .groupBy(*key_cols, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select(struct(*key_cols).alias("doc"), "start", "end")
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the given spans and return ``doc_id``, the cleaned ``text``, ``removed_spans`` and ``removed_bytes``.

    Documents without spans keep their original text, even if it is null or empty.
    """
    spans_by_doc = spans.groupBy("doc").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        F.sum(col("end") - col("start")).alias("bytes"),
    )
    text, spans = col("text"), col("spans")
    return (
        docs.select(document_key(docs), "text")
        .join(array_lookup_table(spans_by_doc, "spans"), "doc", "left")
        .select(
            "doc.doc_id",
            when(spans.isNull(), text)
            .otherwise(strip_spans(text, spans))
            .alias("text"),
            coalesce(spans, array()).alias("removed_spans"),
            coalesce("bytes", lit(0)).alias("removed_bytes"),
        )
    )


def _chunk_batches(
    chunk_words: int, min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct_idx = _get_distinct_row_indices(batch)
        sizes = byte_lengths(batch["text"])[distinct_idx]
        parts = [
            _chunk_rows(batch.take(distinct_idx[rows]), chunk_words, min_words)
            for rows in iter_sub_batches(sizes)
        ]
        digests = np.concatenate([part["digest"] for part in parts])
        digest_order = np.argsort(digests, kind="stable")
        is_repeat = np.empty(len(digests), bool)
        is_repeat[digest_order] = ~mark_run_starts(digests[digest_order])
        for part, flags in zip(
            parts, np.split(is_repeat, np.cumsum([len(part) for part in parts]))
        ):
            yield part.append_column("is_repeat", pa.array(flags))


def _get_distinct_row_indices(batch: pa.RecordBatch) -> np.ndarray:
    """Return the index of the first row for each (``doc_id``, ``text_hash``), in ascending order."""
    keys = pa.table(
        {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "row": np.arange(len(batch)),
        }
    )
    return np.sort(
        keys.group_by(["doc_id", "text_hash"], use_threads=False).aggregate(
            [("row", "min")]
        )["row_min"]
    )


def _chunk_rows(
    documents: pa.RecordBatch, chunk_words: int, min_words: int
) -> pa.RecordBatch:
    runs = build_chunk_runs(
        split_into_chunks(documents["text"], chunk_words), min_words
    )
    key_arrays = {
        name: documents[name].take(runs.row) for name in ("doc_id", "text_hash")
    }
    span_arrays = {
        "start": runs.start.astype(np.int32),
        "end": runs.end.astype(np.int32),
    }
    return pa.record_batch(key_arrays | span_arrays | {"digest": runs.digest})
