"""File utilities for any file system that Spark is configured to use."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def absolute_path(self) -> str:
        """Return the folder's fully qualified URI, which is independent of the working directory."""
        return self._system.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._system.exists(self._resolve(name))

    def subfolders(self, name: str) -> list[str]:
        """Return the sorted names of a folder's immediate subfolders."""
        entries = self._system.listStatus(self._resolve(name))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str, max_bytes: int | None = None) -> bytes:
        """Read a small file as bytes; raise ``ValueError`` if it is larger than ``max_bytes``."""
        if (
            max_bytes is not None
            and self._system.getFileStatus(self._resolve(name)).getLen() > max_bytes
        ):
            raise ValueError(f"{self.path}/{name} is larger than {max_bytes} bytes.")
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._resolve(f"{name}.{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._resolve(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def make_temporary(self, prefix: str) -> str:
        """Create a temporary subfolder that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        self._system.mkdirs(self._resolve(name))
        self._system.deleteOnExit(self._resolve(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a temporary subfolder, yield its path, and delete it when the context exits."""
        name = f"{prefix}-{uuid4().hex}"
        self._system.mkdirs(self._resolve(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._system.delete(self._resolve(name), True)
