"""Utilities for marker files, small control files and file metadata on any file system that Spark supports."""

import re
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import SparkSession


class StoragePath:
    """A path on a Hadoop-compatible file system, accessed with the Spark session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def has_data(self) -> bool:
        """Return whether this file or directory contains at least one byte of data."""
        return self.size()[0] > 0

    def size(self) -> tuple[int, int]:
        """Return the recursive byte count and file count, or zeros if the path does not exist."""
        if not self.exists():
            return 0, 0
        summary = self._fs.getContentSummary(self._path)
        return summary.getLength(), summary.getFileCount()

    def child_names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a new file atomically by writing to a temporary path and renaming it."""
        if self.exists():
            raise FileExistsError(self.qualified())
        temp_path = self._hadoop_path(self._path.getParent(), f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"Could not create {self.qualified()}")

    def move_to(self, target: str) -> None:
        if not self._fs.rename(self._path, self._hadoop_path(target)):
            raise OSError(f"Could not move {self.qualified()} to {target}")

    def remove(self) -> None:
        """Delete this directory recursively. Only use on directories the caller created in the current run."""
        self._fs.delete(self._path, True)

    def new_temporary_folder(self) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._hadoop_path(self._path, f"touchline-temporary-{uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()


def resolve_arrow_filesystem(
    spark: SparkSession, path: str
) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and a path within it, for use on executors."""
    uri = StoragePath(spark, path).qualified()
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
