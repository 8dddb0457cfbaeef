"""Basic file operations for any Hadoop-compatible file system accessible to the cluster."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. All names are relative to this folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(str(location))
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._system.makeQualified(path).toString()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._system.exists(self._resolve(name))

    def make(self, name: str) -> None:
        self._system.mkdirs(self._resolve(name))

    def last_match(self, pattern: str) -> str | None:
        """Return the last file name, in sort order, that matches a glob pattern, or None if there is no match."""
        statuses = self._system.globStatus(self._resolve(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._system.globStatus(self._resolve(pattern)) or []
        return sorted(
            status.getPath().toString().removeprefix(f"{self.location}/")
            for status in statuses
        )

    def rename(self, name: str, new_name: str) -> None:
        if not self._system.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(f"could not rename {self.path(name)}")

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False and change nothing if it already exists."""
        target_path = self._resolve(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.exists(target_path) and self._system.rename(
            temp_path, target_path
        ):
            return True
        self._system.delete(temp_path, False)
        if not self._system.exists(target_path):
            raise OSError(f"could not create {self.path(name)}")
        return False

    def new_folder(self, prefix: str, temporary: bool = False) -> str:
        """Create a uniquely named folder and return its name. If `temporary`, it is deleted on application exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        if temporary:
            self._system.deleteOnExit(self._resolve(name))
        return name

    @contextmanager
    def passing_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named temporary folder, yield its path, and delete it when the `with` block exits."""
        name = self.new_folder(prefix)
        try:
            yield self.path(name)
        finally:
            self._system.delete(self._resolve(name), True)

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))
