"""Jobs that run the text operators on the input tables with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    size,
    sort_array,
    transform,
    xxhash64,
)

from cityreach.llm.boilerplate import find_boilerplate_lines, remove_lines
from cityreach.llm.chat import format_chats, parse_chat, extract_trained_text
from cityreach.llm.contamination import compute_benchmark_overlap
from cityreach.llm.corpus import read_table
from cityreach.llm.exact_duplicates import find_exact_duplicates, sha256
from cityreach.llm.expressions import null_to_empty
from cityreach.llm.language import predict_language, train_language_model
from cityreach.llm.licenses import scan_licenses
from cityreach.llm.mixing import sample_to_targets
from cityreach.llm.passages import remove_spans, find_repeated_spans
from cityreach.llm.sharding import assign_shards
from cityreach.llm.similarity.join import near_duplicates
from cityreach.llm.topics import profile_documents
from cityreach.operators.skew import repartition_small_scan

SHARDS = 8


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_language_model(docs.filter(~is_held_out))
    return (
        repartition_small_scan(docs.select("doc_id", "text"), "doc_id")
        .select("doc_id", predict_language(col("text"), model).alias("verdict"))
        .select("doc_id", is_held_out.alias("held_out"), "verdict.*")
    )


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Build a manifest of shards whose row counts differ by at most one, co-locating identical texts where they fit.

    With bounded loads, adding a shard can move a few rows between existing shards, so ``grown_shard`` is left null.
    """
    text = null_to_empty("text")
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("content"),
    )
    return assign_shards(entries, col("content"), shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def without_boilerplate(
    spark: SparkSession, data_dir: str, min_sites: int = 5
) -> DataFrame:
    """Remove boilerplate lines, those that appear in at least ``min_sites`` sources, from every document."""
    docs = read_table(spark, data_dir, "documents")
    return remove_lines(docs, find_boilerplate_lines(docs, "source", min_sites))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and classify how restrictive they are."""
    return scan_licenses(
        repartition_small_scan(
            read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
        )
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one with the largest ID among those with identical text."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence of each."""
    docs = read_table(spark, data_dir, "documents")
    return remove_spans(docs, find_repeated_spans(docs))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and compute audit digests of the turns and loss-span text parsed back from the output.

    Hashing requires the full text, so the parts of a long conversation are concatenated first.
    """
    formatted = col("formatted")
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    text_cols = {
        "lines": array_join(lines, ""),
        "loss": extract_trained_text(formatted, col("loss_spans")),
    }
    count_cols = {
        "n_turns": size("turns"),
        "formatted_chars": length(formatted),
        "n_blocks": col("n_blocks"),
    }
    parts = (
        format_chats(turns)
        .withColumn("turns", parse_chat(formatted))
        .withColumns(text_cols | count_cols)
    )
    concat_exprs = (
        expr(f"listagg({name}) WITHIN GROUP (ORDER BY part)") for name in text_cols
    )
    return (
        parts.filter("is_whole")
        .select("conv_id", *text_cols, *count_cols)
        .union(
            parts.filter("NOT is_whole")
            .groupBy("conv_id")
            .agg(*concat_exprs, *map(F.sum, count_cols))
        )
        .select(
            "conv_id",
            "n_turns",
            sha256(col("lines")).alias("turns_sha256"),
            length("loss").cast("long").alias("loss_chars"),
            sha256(col("loss")).alias("loss_sha256"),
            "formatted_chars",
            "n_blocks",
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items, and count the items that match only with a slop of 1."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return compute_benchmark_overlap(docs, benchmark, slop=1).select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha256(item_ids_csv).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest ID in its connected component, linked by 75% 5-word shingle similarity."""
    components = near_duplicates(read_table(spark, data_dir, "documents"))
    return components.select(
        "doc.doc_id", "n_shingles", col("first.doc_id").alias("component_id")
    )


def balanced_mix(
    spark: SparkSession, data_dir: str, token_fraction: float = 0.5
) -> DataFrame:
    """Return each document's sampling probability and selection flag, rebalancing sources, languages and topics."""
    profiles = profile_documents(read_table(spark, data_dir, "documents"))
    return (
        sample_to_targets(profiles, "doc", token_fraction=token_fraction)
        .select("doc.doc_id", "*")
        .drop("doc")
    )
