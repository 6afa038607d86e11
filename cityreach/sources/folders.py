"""Folder listings and small marker files, on any file system that Spark is configured for."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A path on one of Spark's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every machine."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path is an existing directory (False for a regular file)."""
        return self._fs.isDirectory(self._path)

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return self._fs.exists(self._child(name))

    def stamp(self, name: str) -> str:
        """Return a fingerprint of a file's size and modification time, for change detection."""
        status = self._fs.getFileStatus(self._child(name))
        return f"{status.getLen()}-{status.getModificationTime()}"

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths in the folder that match a glob pattern."""
        statuses = self._fs.globStatus(self._child(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def read_text(self, name: str) -> str:
        """Read a small file in the folder as text."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new text file by writing to a temporary path and renaming it once complete."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._child(name)):
            raise OSError(f"could not create {name} in {self.uri}")

    def _child(self, name: str):
        return self._path_class(self._path, name)
