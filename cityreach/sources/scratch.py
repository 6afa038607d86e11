"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from typing import Any
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``. Only a local session may do without that setting."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path not in (current_dir or ""):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cityreach-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a unique path in the shared checkpoint directory."""
    return output_dir or f"{shared_folder(spark)}/output-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` once and return a DataFrame backed by a reliable checkpoint."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute aggregates over all its rows in the same pass."""
    observation = Observation()
    checkpointed = materialize(
        df.observe(
            observation, *(column.alias(name) for name, column in aggregates.items())
        )
    )
    return checkpointed, observation.get
