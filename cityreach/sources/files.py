"""A sink for files with custom names, which Spark's writers do not support."""

import posixpath
from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cityreach.sources.folders import Folder
from cityreach.sources.scratch import materialize

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Target:
    """An output folder accessed through PyArrow, usable on both the driver and executors."""

    def __init__(self, uri: str):
        scheme, location = uri.split(":", 1)
        if scheme == "file":
            self._fs = fs.LocalFileSystem()
            self._root = location
        else:
            self._fs, self._root = fs.FileSystem.from_uri(
                f"{_ARROW_SCHEMES.get(scheme, scheme)}:{location}"
            )

    def create(self) -> None:
        self._fs.create_dir(self._root)

    def has(self, path: str = "") -> bool:
        return (
            self._fs.get_file_info(posixpath.join(self._root, path)).type
            != fs.FileType.NotFound
        )

    def write(self, path: str, content: pa.Buffer | bytes) -> None:
        """Write to a temporary file and rename it, so readers never see a partial file and retries are idempotent."""
        folder = posixpath.dirname(f"{self._root}/{path}")
        temp_path = f"{folder}/.draft-{uuid4().hex}"
        self._fs.create_dir(folder)
        with self._fs.open_output_stream(temp_path) as stream:
            stream.write(content)
        self._fs.move(temp_path, f"{self._root}/{path}")


def write_files(
    files: DataFrame,
    folder: str,
    after_each: Callable[[Target, str], None] | None = None,
) -> DataFrame:
    """Write each row's ``content`` to its ``path`` under the folder, and return the rows without their content.

    Files are written on the executors, which call ``after_each`` after each completed write. A task that cannot
    access the folder fails instead of writing to its local disk.
    """
    uri = Folder(files.sparkSession, folder).uri
    Target(uri).create()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = Target(uri)
        if not target.has():
            raise FileNotFoundError(f"{uri} is not shared with the executors")
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                target.write(path, content.as_buffer())
                if after_each:
                    after_each(target, path)
            yield batch.drop_columns("content")

    encoded = files.withColumn("content", col("content").cast("binary"))
    return materialize(
        encoded.mapInArrow(write_partition, files.drop("content").schema)
    )
