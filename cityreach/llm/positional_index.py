"""A positional inverted index with phrase and proximity search, using only DataFrame operations."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from cityreach.llm.corpus import document_key, store_table
from cityreach.llm.expressions import null_to_empty
from cityreach.operators.skew import broadcast_if_small, can_broadcast, lookup_table
from cityreach.sources.scratch import materialize, materialize_with

# Appended after each document's last word, so its position gives the document length.
_END_SENTINEL = ""
# Runs of non-alphanumeric ASCII characters.
_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def tokenize(text: Column) -> Column:
    """Split ``text`` into words (runs of ASCII alphanumerics and non-ASCII characters), lowercasing only A-Z."""
    return transform(_split_words(text), _normalise_term)


def build_index(
    docs: DataFrame, path: str | None = None, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Write the postings (``term``, ``doc``, ``position``) to Parquet without a shuffle and read them back.

    ``path`` must not already exist, and defaults to a new directory under the shared directory. If the query phrases
    are known in advance, pass their ``term``s as ``vocabulary``. Other terms are dropped only if it can be broadcast.
    """
    spark = docs.sparkSession
    words = docs.select(
        document_key(docs),
        concat(_split_words(docs["text"]), lit([_END_SENTINEL])).alias("words"),
    )
    postings = words.select("doc", posexplode_outer("words").alias("position", "word"))
    postings = postings.select(
        _normalise_term(col("word")).alias("term"), "doc", "position"
    )
    if vocabulary is not None:
        index_terms = (
            vocabulary.select("term")
            .union(spark.range(1).select(lit(_END_SENTINEL)))
            .distinct()
        )
        index_terms, totals = materialize_with(index_terms, terms=count("*"))
        if can_broadcast(spark, totals["terms"]):
            postings = postings.join(broadcast(index_terms), "term", "left_semi")
    return store_table(postings, path)


def get_document_lengths(index: DataFrame) -> DataFrame:
    """Return ``doc`` and its word count (``n_words``) for every indexed row."""
    return index.filter(col("term") == _END_SENTINEL).select(
        "doc", col("position").cast("long").alias("n_words")
    )


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all phrase matches and return their ``doc``, ``phrase_id``, ``start`` and ``is_exact``.

    ``phrases`` must have a unique ``phrase_id`` and a ``terms`` array. Each occurrence of a phrase's rarest term
    anchors a candidate ``start``. The candidate matches if every other term is within ``slop`` words of its expected
    position, and is exact if all terms are at their expected positions.

    The posting lists of the two rarest terms are intersected first, offset by their distance in the phrase. The other
    terms, however frequent, are then looked up only in the candidate documents. Postings are always joined to each
    other on document and position, so a frequent term is never concentrated in a single task.
    """
    phrase_terms, totals = materialize_with(
        phrases.select(
            "phrase_id",
            size("terms").alias("length"),
            posexplode("terms").alias("offset", "term"),
        ),
        rows=count("*"),
    )

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return broadcast_if_small(df, totals["rows"])

    def get_postings(terms: DataFrame) -> DataFrame:
        return index.join(maybe_broadcast(terms.toDF("term")), "term", "left_semi")

    rarest_pairs = materialize(
        _select_two_rarest_terms(
            phrase_terms,
            maybe_broadcast(
                get_postings(phrase_terms.select("term")).groupBy("term").count()
            ),
        )
    )
    # Overlapping phrases usually share their two rarest terms, so intersect each distinct pair only once.
    pair_cols = ["anchor", "partner", "gap"]
    shifts = explode(lit(list(range(-slop, slop + 1)))).alias("shift")
    join_keys = ["doc", "position", "term"]
    candidates = materialize(
        index.selectExpr("term AS anchor", "doc", "position AS anchored_at")
        .join(maybe_broadcast(rarest_pairs.select(*pair_cols).distinct()), "anchor")
        .select("*", shifts)
        .withColumns(
            {"term": col("partner"), "position": expr("anchored_at + gap + shift")}
        )
        .join(get_postings(rarest_pairs.select("partner")), join_keys, "left_semi")
        .select("doc", "anchored_at", *pair_cols)
        .distinct()
        .join(maybe_broadcast(rarest_pairs), pair_cols)
        .select("doc", "phrase_id", expr("anchored_at - anchor_offset").alias("start"))
    )
    candidate_postings = index.join(
        lookup_table(candidates.select("doc").distinct()), "doc", "left_semi"
    )
    return (
        candidates.join(maybe_broadcast(phrase_terms), "phrase_id")
        .select("*", shifts)
        .withColumn("position", expr("start + offset + shift"))
        .join(candidate_postings, join_keys, "left_semi")
        .groupBy("doc", "phrase_id", "start", "length")
        .agg(
            count_distinct("offset").alias("nearby"),
            count_if(col("shift") == 0).alias("in_place"),
        )
        .filter("nearby = length")
        .select(
            "doc", "phrase_id", "start", expr("in_place = length").alias("is_exact")
        )
    )


def _select_two_rarest_terms(
    phrase_terms: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Return each phrase's rarest term (``anchor``), second rarest (``partner``) and their signed ``gap`` in words."""
    sort_key = struct(coalesce("count", lit(0)), "offset", "term")
    ranked = (
        phrase_terms.join(frequencies, "term", "left")
        .groupBy("phrase_id")
        .agg(sort_array(collect_list(sort_key)))
    )
    anchor = col("ranked")[0]
    partner = coalesce(get("ranked", 1), col("ranked")[0])
    return ranked.toDF("phrase_id", "ranked").select(
        "phrase_id",
        anchor.term.alias("anchor"),
        anchor.offset.alias("anchor_offset"),
        partner.term.alias("partner"),
        (partner.offset - anchor.offset).alias("gap"),
    )


def _split_words(text: Column) -> Column:
    return array_remove(split(null_to_empty(text), _WORD_SEPARATOR_PATTERN), "")


def _normalise_term(word: Column) -> Column:
    # ASCII fast path: lower() gives the same result as translate() and is several times faster.
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(word) == octet_length(word), lower(word)).otherwise(translated)
