"""Near-duplicate clustering: the connected components of all document pairs that meet a similarity threshold.

Shingle sets are partitioned into size-bounded blocks by their smallest token, which co-locates most similar sets.
Candidate pairs are never shuffled. Instead, a set is sent as a probe to each block where it has candidates and is
compared with the sets assigned to that block (its residents), in two rounds:

1. Each block links its residents, and the leader of each signature probes the other blocks with that signature.
   This connects a cluster of near duplicates of any size in linear time.
2. A set not yet connected to the leader of one of its signatures probes the blocks with that signature.
   This holds for at least one of any two similar but unconnected sets, so no link between components is missed.
"""

import math
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from cityreach.llm.batches import pack_arrays
from cityreach.llm.corpus import (
    anti_join_documents,
    semi_join_documents,
    store_table,
    with_row_key,
)
from cityreach.llm.similarity.frequencies import (
    BUCKET_COUNTS_SCHEMA,
    count_block_tokens,
    count_in_bucket,
    look_up_corpus_counts,
)
from cityreach.llm.similarity.shingles import build_shingle_sets
from cityreach.llm.similarity.signatures import (
    SimilarityConfig,
    compute_prefix_signatures,
)
from cityreach.llm.similarity.verification import Link, CandidateVerifier
from cityreach.operators.components import with_connected_components
from cityreach.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    join_figures,
    lookup_table,
    salt,
)
from cityreach.sources.scratch import materialize, materialize_with

_SHINGLE_SET_SCHEMA = (
    "doc_ids array<long>, text_hash long, size long, anchor long, bytes long, tokens binary, "
    "postings array<struct<signature: long, reach: long>>"
)
# Per-row overhead added to the content size, which bounds the number of tiny rows in a block.
_ROW_BYTES = 400
_LINKS_PER_BATCH = 100_000


def near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return each row's ``doc``, ``n_shingles`` and ``first``, the ``doc`` with the smallest ID in its cluster.

    A text that is null or has no words has no shingles and forms its own cluster. Null IDs sort last.
    ``block_bytes`` bounds how much data a task holds at once and does not affect the result.
    """
    sets_df, residents_df, postings = _index(docs, rule, block_bytes)
    cross_block_df = _find_cross_block_signatures(postings)
    leader_probes_df = cross_block_df.filter("block != leader_block").selectExpr(
        "leader AS node", "block", "leader_bytes AS bytes"
    )
    links_df = _verify_candidates(
        residents_df,
        leader_probes_df,
        CandidateVerifier.spanning_links,
        rule,
        block_bytes,
        among_residents=True,
    )
    components_df = lookup_table(
        with_connected_components(
            residents_df.select("node", _min_doc_in_node()), "node", links_df, ["block"]
        )
    )

    leader_components_df = cross_block_df.join(
        components_df.selectExpr("node AS leader", "component AS leading"), "leader"
    )
    members_df = materialize(
        postings.join(
            leader_components_df.select("signature", "block", "leading"),
            ["signature", "block"],
        )
        .join(components_df.select("node", "component"), "node")
        .withColumn("is_stray", col("component") != col("leading"))
        .drop("leading")
    )
    candidates_df = residents_df.drop("component").join(
        lookup_table(members_df.select("node", "component").distinct()), "node"
    )
    remaining_probes_df = _find_probe_targets(
        members_df, expr("is_stray AND target != block")
    )
    links_df = _verify_candidates(
        candidates_df,
        remaining_probes_df,
        CandidateVerifier.spanning_links,
        rule,
        block_bytes,
        among_residents=False,
    )
    return (
        sets_df.join(
            lookup_table(_find_group_representatives(components_df, links_df)),
            "node",
            "left",
        )
        .select("*", _min_doc_in_node(), explode("doc_ids").alias("doc_id"))
        .withColumn("doc", struct("doc_id", "text_hash"))
        .selectExpr(
            "doc",
            "size AS n_shingles",
            "IF(size > 0, coalesce(first, own_first), doc) AS first",
        )
    )


def find_similar_pairs(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 4 << 20,
) -> tuple[DataFrame, DataFrame]:
    """Return all distinct similar node pairs (``a``, ``b``, ``similarity``), and each row's ``doc`` and ``node``.

    A node represents identical texts, so exact duplicates are not expanded into pairs. Near duplicates are, which is
    quadratic in the cluster size; ``near_duplicates`` finds the same clusters without that cost.
    """
    sets_df, residents_df, postings = _index(docs, rule, block_bytes)
    targets_df = _find_probe_targets(
        postings.withColumn("component", col("node")), expr("target > block")
    )
    links_df = _verify_candidates(
        residents_df,
        targets_df,
        CandidateVerifier.all_links,
        rule,
        block_bytes,
        among_residents=True,
    )
    members_df = sets_df.select("node", "text_hash", explode("doc_ids").alias("doc_id"))
    return links_df.drop("block"), members_df.select(
        struct("doc_id", "text_hash").alias("doc"), "node"
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster, unchanged and only once even if it is duplicated."""
    duplicates_df, metrics = materialize_with(
        near_duplicates(docs, rule)
        .groupBy("doc", "first")
        .count()
        .filter("doc != first OR count > 1"),
        repeated=count_if(col("doc") == col("first")),
    )
    deduplicated_df = anti_join_documents(docs, duplicates_df)
    if not metrics["repeated"]:
        return deduplicated_df
    return deduplicated_df.union(
        semi_join_documents(docs, duplicates_df.filter("doc = first")).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _index(
    docs: DataFrame, rule: SimilarityConfig, block_bytes: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all sets, the matchable sets with their ``block`` and singleton ``component``, and their postings."""
    if rule.width < 1 or not 0 < rule.percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    sets_df = _build_sets_with_signatures(docs, rule, block_bytes)
    residents_df, _ = _assign_blocks(
        sets_df.filter("bytes > 0"), "anchor", "node", col("bytes"), block_bytes
    )
    postings = residents_df.select("node", "block", "size", "bytes", inline("postings"))
    return sets_df, residents_df.withColumn("component", col("node")), postings


def _assign_blocks(
    rows: DataFrame, key: str, id_col: str, size: Column, block_bytes: int
) -> tuple[DataFrame, int]:
    """Return the rows with ``block`` added, and the block count. Equal keys share a block, but hot keys are salted."""
    max_key_bytes = block_bytes / 2
    key_sizes_df = rows.rollup(key).agg(
        F.sum(coalesce(size, lit(0)) + _ROW_BYTES).alias("load")
    )
    hot_keys_df, metrics = materialize_with(
        key_sizes_df.filter((col("load") > max_key_bytes) | isnull(key)),
        rows=count("*"),
        load=F.max("load"),
    )
    num_blocks = max(
        math.ceil((metrics["load"] or 0) / block_bytes),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    key_salt = pmod(xxhash64(id_col), ceil(col("load") / max_key_bytes))
    block = pmod(xxhash64(key, key_salt), lit(num_blocks)).alias("block")
    return (
        rows.join(broadcast_if_small(hot_keys_df, metrics["rows"]), key, "left").select(
            *rows.columns, block
        ),
        num_blocks,
    )


def _build_sets_with_signatures(
    docs: DataFrame, rule: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Build one ``node`` per distinct text in each block. Only matchable nodes have nonzero ``bytes`` and postings.

    The texts are shuffled once and read twice: to count their tokens, then to compute signatures from the counts.
    """
    hashed_df = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    texts_df, num_blocks = _assign_blocks(
        with_row_key(hashed_df),
        "text_hash",
        "row_key",
        octet_length("text"),
        block_bytes,
    )
    texts_df = texts_df.drop("row_key")
    bucket_bits = max(num_blocks.bit_length() - 1, 0)

    def count_tokens(block: pa.Table) -> pa.Table:
        shingle_sets = build_shingle_sets(block["text"].unique(), rule.width)
        return count_block_tokens(
            block["block"][0].as_py(), np.concatenate(shingle_sets), bucket_bits
        )

    def compute_signatures(block: pa.Table, corpus_counts: pa.Table) -> pa.Table:
        return _compute_block_signatures(block, corpus_counts, rule, bucket_bits)

    partial_counts_df = texts_df.groupBy("block").applyInArrow(
        count_tokens, BUCKET_COUNTS_SCHEMA
    )
    corpus_counts_df = partial_counts_df.groupBy("bucket").applyInArrow(
        count_in_bucket, BUCKET_COUNTS_SCHEMA
    )
    sets_df = (
        texts_df.groupBy("block")
        .cogroup(corpus_counts_df.groupBy("block"))
        .applyInArrow(compute_signatures, _SHINGLE_SET_SCHEMA)
    )
    return store_table(sets_df.withColumn("node", monotonically_increasing_id()))


def _compute_block_signatures(
    block: pa.Table, corpus_counts: pa.Table, rule: SimilarityConfig, bucket_bits: int
) -> pa.Table:
    texts = block.group_by(["text_hash", "text"], use_threads=False).aggregate(
        [("doc_id", "list")]
    )
    shingle_sets = build_shingle_sets(texts["text"].combine_chunks(), rule.width)
    sizes = np.array([len(tokens) for tokens in shingle_sets])
    counts_per_set = np.split(
        look_up_corpus_counts(corpus_counts, np.concatenate(shingle_sets), bucket_bits),
        np.cumsum(sizes)[:-1],
    )

    empty_entry = (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    entries = []
    for tokens, counts in zip(shingle_sets, counts_per_set):
        # Drop tokens unique to this text, since they cannot contribute to any overlap.
        shared_tokens = tokens[counts > 1]
        can_match = 0 < rule.least_overlap(len(tokens)) <= len(shared_tokens)
        entries.append(
            (shared_tokens, *compute_prefix_signatures(tokens, counts, rule))
            if can_match
            else empty_entry
        )
    shared_tokens, signatures, size_bounds = zip(*entries)
    token_offsets, posting_offsets = (
        np.cumsum([0, *map(len, arrays)]) for arrays in (shared_tokens, signatures)
    )
    postings = pa.StructArray.from_arrays(
        [np.concatenate(signatures), np.concatenate(size_bounds)],
        ["signature", "reach"],
    )
    return pa.table(
        {
            "doc_ids": texts["doc_id_list"],
            "text_hash": texts["text_hash"],
            "size": sizes,
            "anchor": np.array(
                [tokens[0] if len(tokens) else 0 for tokens in shared_tokens], np.uint64
            ).view(np.int64),
            "bytes": np.diff(8 * token_offsets + 16 * posting_offsets),
            "tokens": pack_arrays(np.concatenate(shared_tokens), token_offsets),
            "postings": pa.ListArray.from_arrays(posting_offsets, postings),
        }
    )


def _find_cross_block_signatures(postings: DataFrame) -> DataFrame:
    """Return one row per ``block`` for each ``signature`` found in multiple blocks, with the signature's ``leader``."""
    # The tiny hash term breaks ties consistently across signatures, so that a cluster has few leaders.
    score = col("reach") / col("size") + xxhash64("node") / 2.0**90
    leader_cols = ["node", "bytes"]
    signature_window = Window.partitionBy("signature")
    return lookup_table(
        postings.groupBy("signature", "block")
        .agg(
            F.max(score).alias("rank"),
            *(max_by(name, score).alias(name) for name in leader_cols),
        )
        .withColumn(
            "best", F.max(struct("rank", *leader_cols, "block")).over(signature_window)
        )
        .withColumn("blocks", count("*").over(signature_window))
        .filter("blocks > 1")
        .selectExpr(
            "signature",
            "block",
            "best.node leader",
            "best.block leader_block",
            "best.bytes leader_bytes",
        )
    )


def _find_probe_targets(postings: DataFrame, condition: Column) -> DataFrame:
    """Find ``target`` blocks meeting ``condition`` where another component shares a signature within size bounds."""
    block_stats_df = postings.groupBy("signature", col("block").alias("target")).agg(
        when(F.min("component") == F.max("component"), F.min("component")).alias(
            "sole_component"
        ),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    return (
        postings.join(block_stats_df, "signature")
        .filter(condition)
        .filter(
            "NOT component <=> sole_component AND least_size <= reach AND size <= most_reach"
        )
        .selectExpr("node", "target AS block", "bytes")
    )


def _verify_candidates(
    sets_df: DataFrame,
    targets_df: DataFrame,
    find_links: Callable[[CandidateVerifier], Iterator[Link]],
    rule: SimilarityConfig,
    block_bytes: int,
    among_residents: bool,
) -> DataFrame:
    """Return the links among each ``block``'s resident and probe sets. Blocks with too much probe data are salted."""
    targets_df = materialize(targets_df.distinct())
    hot_blocks = find_hot_keys(
        targets_df.groupBy("block").agg(F.sum("bytes").alias("load")),
        ["block"],
        "load",
        block_bytes,
    )
    sets_df = sets_df.select("node", "block", "component", "size", "tokens", "postings")
    targets_df, residents_df = salt(targets_df, sets_df, hot_blocks)
    probes_df = sets_df.drop("block").join(
        lookup_table(targets_df.drop("bytes")), "node"
    )

    def verify_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_sets = pa.Table.from_batches(list(batches))
        links = find_links(
            CandidateVerifier(
                block_sets, rule, among_residents and block_sets["part"][0].as_py() == 0
            )
        )
        while link_batch := list(islice(links, _LINKS_PER_BATCH)):
            columns = [
                *map(pa.array, zip(*link_batch)),
                pa.repeat(block_sets["block"][0], len(link_batch)),
            ]
            yield pa.record_batch(columns, ["a", "b", "similarity", "block"])

    return (
        residents_df.withColumn("is_visitor", lit(False))
        .unionByName(probes_df.withColumn("is_visitor", lit(True)))
        .groupBy("block", "part")
        .applyInArrow(verify_block, "a long, b long, similarity double, block long")
    )


def _min_doc_in_node() -> Column:
    """Return the ``doc`` with the smallest ID among a node's identical texts."""
    return struct(array_min("doc_ids").alias("doc_id"), "text_hash").alias("own_first")


def _find_group_representatives(nodes: DataFrame, links_df: DataFrame) -> DataFrame:
    """Merge linked components and return each ``node`` with ``first``, the lowest-ID document in its cluster."""
    nodes = nodes.withColumnRenamed("component", "piece")
    min_doc = F.min(struct(isnull("own_first.doc_id"), "own_first")).own_first
    components_df = nodes.groupBy("piece").agg(
        min_doc.alias("own_first"), count("*").alias("nodes")
    )
    components_df = with_connected_components(
        components_df, "piece", links_df, ["block"]
    )
    clusters_df = components_df.groupBy("component").agg(
        min_doc.alias("first"), count("*").alias("pieces")
    )
    components_df = join_figures(
        components_df, clusters_df, ["component"], "pieces"
    ).select("piece", "nodes", "first")
    return join_figures(nodes, components_df, ["piece"], "nodes").select(
        "node", "first"
    )
