"""Hadoop FileSystem helpers for operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class WrongFolderError(FileNotFoundError):
    """Raised when a folder does not contain the expected data."""


class Folder:
    """A folder on a Hadoop file system, which may not exist yet. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def names(self, subfolder: str = "") -> list[str]:
        """List a subfolder's entries in sorted order, excluding those that Spark treats as hidden."""
        path = self._hadoop_path(self / subfolder)
        if not self._system.exists(path):
            return []
        names = (status.getPath().getName() for status in self._system.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder exists."""
        return self._system.exists(self._hadoop_path(self / name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file; raise ``FileExistsError`` if the target already exists."""
        if self.has(new_name) or not self._system.rename(
            *(self._hadoop_path(self / entry) for entry in (name, new_name))
        ):
            raise FileExistsError(self / new_name)

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise ``FileExistsError`` if it already exists."""
        target_path = self._hadoop_path(self / name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, target_path):
            raise FileExistsError(self / name)
