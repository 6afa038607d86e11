"""Read input tables as streams and run streaming queries until all available data is processed."""

import math
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from cityreach.domain.versions import split_by_arrival_time
from cityreach.session import stream_settings
from cityreach.sources.folders import Folder
from cityreach.sources.inputs import empty_table, input_path, read_input
from cityreach.sources.scratch import materialize
from cityreach.sources.tables import StoredTable

# Default number of micro-batches to split a backlog into.
BATCHES = 3

_MAX_FILES_PER_BATCH = 10_000


def read_input_stream(
    spark: SparkSession, table_name: str, data_dir: str, work_dir: str, batches: int
) -> DataFrame:
    """Read an input table as a stream, splitting its existing data into about ``batches`` micro-batches.

    A directory is streamed in place, and files added later are picked up by the next run. A single file cannot be
    split across batches, so whenever it changes, its new rows are staged as files in ``work_dir``.
    """
    df = read_input(spark, data_dir, table_name)
    path = input_path(data_dir, table_name)
    if not Folder(spark, path).exists():
        marker = f"_seen-{Folder(spark, data_dir).stamp(posixpath.basename(path))}"
        path = f"{work_dir}/_{table_name}_feed"
        if not Folder(spark, path).has(marker):
            _append_new_rows(df, path, batches)
            Folder(spark, path).create_text(marker, "")
    file_count = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    files_per_batch = min(_MAX_FILES_PER_BATCH, max(1, math.ceil(file_count / batches)))
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def process_available_batches(
    stream: DataFrame,
    work_dir: str,
    handler: Callable[[DataFrame, str], None],
    mode: str = "append",
) -> None:
    """Call ``handler`` on each available micro-batch, with a label that is stable across replays."""
    with stream_settings(stream.sparkSession):
        query = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(
                lambda batch_df, batch_id: handler(batch_df, f"batch-{batch_id}")
            )
            .option("checkpointLocation", f"{work_dir}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    aggregate: DataFrame, work_dir: str, key_cols: list[str]
) -> DataFrame:
    """Run a streaming aggregation, upsert each batch's updated groups into a table, and return that table.

    Each group holds its cumulative totals, so the upsert is idempotent.
    """
    spark = aggregate.sparkSession
    table = StoredTable(spark, f"{work_dir}/table", key_cols, partition_by=())
    process_available_batches(
        aggregate, work_dir, lambda batch_df, _: table.merge(batch_df), mode="update"
    )
    return table.read() if table.exists() else empty_table(spark, aggregate.schema)


def _append_new_rows(df: DataFrame, path: str, num_splits: int) -> None:
    """Append rows whose ID (the first column) is not yet at ``path``. Edits are written in arrival order.

    Rows with the same ID are exact duplicates, so retrying an interrupted run neither loses nor repeats data.
    """
    spark, id_col = df.sparkSession, df.columns[0]
    if Folder(spark, path).exists():
        df = materialize(
            df.join(spark.read.schema(df.schema).parquet(path), id_col, "left_anti")
        )
    if "received_at" in df.columns:
        splits = split_by_arrival_time(df, num_splits)
    else:
        splits = [
            df.filter(pmod(xxhash64(id_col), lit(num_splits)) == bucket)
            for bucket in range(num_splits)
        ]
    for split in splits:
        split.write.mode("append").parquet(path)
