"""Directory operations and JSON marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on Hadoop-compatible storage. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str) -> Any:
        return self._hadoop_path(self / name)

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def make_temporary(self, prefix: str) -> str:
        """Create a unique, empty subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        self._fs.deleteOnExit(self._at(name))
        return self / name

    def names(self, name: str = "") -> list[str]:
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def rename(self, src: str, dst: str) -> None:
        if not self._fs.rename(self._at(src), self._at(dst)):
            raise OSError(f"could not rename {self / src} to {self / dst}")

    def read_marker(self, name: str) -> dict[str, Any]:
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_marker(self, name: str, content: dict[str, Any]) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)
