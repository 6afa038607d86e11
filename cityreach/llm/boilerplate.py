"""Remove boilerplate lines that appear on many different sites, such as cookie notices and share buttons.

Detection uses a line's distinct site count, not its frequency, so a footer repeated on one large site is kept.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from cityreach.llm.corpus import document_key, array_lookup_table
from cityreach.llm.expressions import evaluate_once
from cityreach.operators.skew import join_figures
from cityreach.sources.scratch import materialize

# Skip the exact count when an estimate is more than this many standard errors from the threshold.
_STANDARD_ERROR_MARGIN = 6


def find_boilerplate_lines(
    docs: DataFrame, site_col: str = "source", min_sites: int = 5, sketch_bits: int = 12
) -> DataFrame:
    """Return ``line_hash``, ``copies``, ``sites`` and ``is_exact`` for lines found on at least ``min_sites`` sites.

    Each task builds one HyperLogLog sketch of sites per line, and the aggregation merges them, so even a line on
    every page costs only one sketch per task. Lines whose estimate is near the threshold have few sites by
    construction; they get an exact distinct count and are flagged ``is_exact``. Null sites are ignored.
    """
    lines = _explode_lines(
        docs, "doc_id", docs[site_col].cast("string").alias("site")
    ).filter("site IS NOT NULL")
    margin = max(
        1.0, min_sites * _STANDARD_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits)
    )
    # Hash the sites first because HLL sketches ignore empty strings.
    approx_site_count = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("site"), sketch_bits)
    )
    is_near_threshold = col("sites") <= min_sites + margin
    line_stats = lines.groupBy("line_hash").agg(
        count("*").alias("copies"), approx_site_count.alias("sites")
    )
    line_stats = materialize(line_stats.filter(col("sites") >= min_sites - margin))
    exact_counts = (
        _find_line_occurrences(line_stats.filter(is_near_threshold), lines)
        .groupBy("line_hash", "copies")
        .agg(count_distinct("site").alias("sites"), lit(True).alias("is_exact"))
        .filter(col("sites") >= min_sites)
    )
    return exact_counts.unionByName(
        line_stats.filter(~is_near_threshold).withColumn("is_exact", lit(False))
    )


def remove_lines(docs: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Remove the lines found by ``find_boilerplate_lines`` from each document.

    Returns ``doc_id``, the cleaned ``text``, ``n_lines`` and ``n_removed``. Lines are split on line feeds and trimmed
    for comparison. All other lines, including blank ones, are preserved byte for byte. A null text stays null and
    has zero lines.
    """
    removals = (
        _find_line_occurrences(boilerplate, _explode_lines(docs, document_key(docs)))
        .groupBy("doc")
        .agg(collect_set("line_number").alias("removed"))
    )

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(
            transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    lines = split("text", "\n")
    return (
        docs.select(document_key(docs), "text")
        .join(array_lookup_table(removals, "removed"), "doc", "left")
        .select(
            "doc.doc_id",
            when(col("removed").isNull(), col("text"))
            .otherwise(evaluate_once(lines, join_remaining_lines))
            .alias("text"),
            coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
            coalesce(array_size("removed"), lit(0)).cast("long").alias("n_removed"),
        )
    )


def _find_line_occurrences(line_stats: DataFrame, lines: DataFrame) -> DataFrame:
    return join_figures(
        lines, line_stats.select("line_hash", "copies"), ["line_hash"], "copies"
    )


def _explode_lines(docs: DataFrame, *id_cols: Column | str) -> DataFrame:
    """Explode documents into one row per non-blank line, with ``id_cols``, ``line_number`` and ``line_hash``."""
    lines = docs.select(
        *id_cols, posexplode(split("text", "\n")).alias("line_number", "line")
    )
    trimmed_line = btrim("line", lit(" \t\r"))
    return (
        lines.filter(trimmed_line != "")
        .withColumn("line_hash", xxhash64(trimmed_line))
        .drop("line")
    )
