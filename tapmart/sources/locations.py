"""List directories and read or write small files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A directory accessed through Spark's Hadoop configuration. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._files.exists(self._resolve(name))

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob."""
        return [self._name(status, pattern) for status in self._glob(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the last glob match in sort order, without fetching the others from the JVM."""
        statuses = self._glob(pattern)
        return self._name(statuses[len(statuses) - 1], pattern) if statuses else None

    def _glob(self, pattern: str):
        return self._files.globStatus(self._resolve(pattern)) or []

    @staticmethod
    def _name(status, pattern: str) -> str:
        depth = pattern.count("/") + 1
        return "/".join(status.getPath().toString().split("/")[-depth:])

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        target_path = self._resolve(name)
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name} was written by another run.")
