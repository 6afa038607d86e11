"""Build training set shards from raw documents: ``python corpus_pipeline.py DATA OUTPUT``.

Each stage consumes the output of the previous one. All stages except the last are filters: they return a subset of
their input rows with every column unchanged. All stages accept an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cityreach.llm.contamination import drop_contaminated
from cityreach.llm.corpus import read_table, store_table
from cityreach.llm.language import drop_unidentified, train_language_model
from cityreach.llm.mixing import sample_documents
from cityreach.llm.queries import SHARDS
from cityreach.llm.sharding import shard_documents
from cityreach.llm.similarity.join import drop_near_duplicates
from cityreach.session import session_builder
from cityreach.sources.scratch import output_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language model on the labelled rows and drop texts that are null, have no letters or match no language.

    If no rows are labelled, every text that contains a letter is kept.
    """
    return drop_unidentified(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group. Identical rows are deduplicated too."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts count as uncontaminated."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, balancing sources, languages and topics. Null is treated as its own category."""
    return sample_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, overwriting any existing columns with those names."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents. Each stage's output is written to ``<output_dir>/<stage>`` and read back.

    These directories must not exist yet. Without ``output_dir``, they are created in the cluster's shared directory.
    """
    output_root = output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to the shards of a training set."
    )
    parser.add_argument("data_dir", help="folder of the documents and benchmark tables")
    parser.add_argument("output_dir", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(session_builder().getOrCreate(), arguments.data_dir, arguments.output_dir)
