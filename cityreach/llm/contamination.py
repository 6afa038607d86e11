"""Detect benchmark contamination using a positional index of the training documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cityreach.llm.corpus import anti_join_documents
from cityreach.llm.expressions import evaluate_once
from cityreach.llm.positional_index import (
    build_index,
    get_document_lengths,
    find_phrases,
    tokenize,
)
from cityreach.operators.skew import broadcast_if_small
from cityreach.sources.scratch import materialize_with


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, sorted ``item_ids`` and ``near_item_ids``, and ``contaminated`` per ``doc``.

    Each item's ``text`` is split into n-grams of ``ngram_size`` words; a shorter item forms a single n-gram. A word is
    a hit if an exact n-gram match covers it. A document is contaminated if it has at least one hit and at least
    ``min_percent`` percent of its words are hits. Near items match only when words may shift by up to ``slop``
    positions; they are listed for review and add no hits. A null text has zero words. Items with a null ``item_id``
    contribute hits but are not listed.
    """
    ngrams, metrics = materialize_with(
        _build_benchmark_ngrams(benchmark, ngram_size),
        items=F.sum(size("item_ids") + 1),
    )
    index = build_index(docs, vocabulary=ngrams.select(explode("terms").alias("term")))
    ngram_items = ngrams.select(
        "phrase_id",
        size("terms").alias("length"),
        explode_outer("item_ids").alias("item_id"),
    )
    is_exact = col("is_exact")
    matches = (
        find_phrases(index, ngrams, slop)
        .join(broadcast_if_small(ngram_items, metrics["items"] or 0), "phrase_id")
        .groupBy("doc")
        .agg(
            collect_set(when(is_exact, struct("start", "length"))).alias("spans"),
            collect_set(when(is_exact, col("item_id"))).alias("exact"),
            collect_set("item_id").alias("near"),
        )
    )
    hit_positions = flatten(
        transform(
            "spans", lambda span: sequence(span.start, span.start + span.length - 1)
        )
    )
    return (
        get_document_lengths(index)
        .join(matches, "doc", "left")
        .select(
            "doc",
            "n_words",
            coalesce(array_size(array_distinct(hit_positions)), lit(0))
            .cast("long")
            .alias("n_hit"),
            coalesce(sort_array("exact"), array()).alias("item_ids"),
            coalesce(sort_array(array_except("near", "exact")), array()).alias(
                "near_item_ids"
            ),
        )
        .withColumn(
            "contaminated",
            (col("n_hit") > 0) & (100 * col("n_hit") >= min_percent * col("n_words")),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop documents that ``compute_benchmark_overlap`` flags as contaminated, leaving other rows unchanged."""
    return anti_join_documents(
        docs,
        compute_benchmark_overlap(docs, benchmark, ngram_size, min_percent).filter(
            "contaminated"
        ),
    )


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return the ``terms`` of each distinct n-gram, with a ``phrase_id`` and the ``item_ids`` that contain it."""
    ngrams = evaluate_once(
        tokenize(benchmark["text"]),
        lambda terms: transform(
            sequence(lit(1), greatest(size(terms) - ngram_size + 1, lit(1))),
            lambda start: F.slice(terms, start, ngram_size),
        ),
    )
    return (
        benchmark.select("item_id", explode(ngrams).alias("terms"))
        .filter(size("terms") > 0)
        .groupBy("terms")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("phrase_id", monotonically_increasing_id())
    )
