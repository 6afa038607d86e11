"""Spark session helpers. The jobs run in any session, but are tuned for these settings."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs checkpoint on every iteration; let Spark clean up its own checkpoints once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column operation takes longer than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-session class loaders are not needed and slow down the loading of generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Streaming state retains every edit seen, so it must be kept off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def session_builder() -> SparkSession.Builder:
    """Return a session builder with ``SETTINGS`` applied."""
    return SparkSession.builder.appName("cityreach").config(map=SETTINGS)


@contextmanager
def stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store and AQE ``SETTINGS``. Streams started in this context keep them permanently."""
    keys = (
        key
        for key in SETTINGS
        if key.startswith(("spark.sql.streaming.", "spark.sql.adaptive."))
    )
    original_conf = {
        key: value
        for key in keys
        if (value := spark.conf.get(key, None)) != SETTINGS[key]
    }
    for key in original_conf:
        spark.conf.set(key, SETTINGS[key])
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Submit the Spark jobs of independent steps concurrently, and return the steps' results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
