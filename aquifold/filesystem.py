"""Metadata operations on any file system Spark supports: local disk, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StagingDirectory:
    """A uniquely named directory owned by the current run, and therefore the only kind it may delete."""

    name: str
    path: str
    discard: Callable[[], object]


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``. Used for small metadata files only, never table data."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        path = self._path(directory)
        if not self._hadoop.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._hadoop.listStatus(path)
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def is_folder(self, path: str) -> bool:
        return self._hadoop.getFileStatus(self._path(path)).isDirectory()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def walk(self, path: str) -> Iterator[tuple[str, int, int]]:
        """Yield the path, size and modification time of a file, or of every file under a directory."""
        for status in self._hadoop.listStatus(self._path(path)):
            if status.isDirectory():
                yield from self.walk(status.getPath().toString())
            else:
                yield status.getPath().toString(), status.getLen(), status.getModificationTime()

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists.

        This is only safe against concurrent writers on file systems with atomic rename, such as HDFS.
        """
        final_path = self._path(path)
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._hadoop.exists(final_path) or not self._hadoop.rename(
            temp_path, final_path
        ):
            raise FileExistsError(path)

    def draft_folder(self, parent: str, prefix: str) -> StagingDirectory:
        """Return a uniquely named staging directory under ``parent``."""
        name = f"{prefix}{uuid.uuid4().hex}"
        path = f"{parent}/{name}"
        return StagingDirectory(
            name, path, discard=lambda: self._hadoop.delete(self._path(path), True)
        )
