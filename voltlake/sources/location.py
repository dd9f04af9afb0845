"""Path operations on any Hadoop-compatible file system configured for the cluster."""

from __future__ import annotations

import copy
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def _at(self, path: object) -> Location:
        """Return a location for another path on the same file system."""
        location = copy.copy(self)
        location._path = path
        return location

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> Location:
        return self._at(self._path_class(f"{self}/{child}"))

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location:
        return self._at(self._path.getParent())

    @property
    def uri(self) -> str:
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def matches(self, pattern: str) -> list[str]:
        """Return the paths under this location that match a glob pattern."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def last_match(self, pattern: str) -> Location | None:
        """Return the lexicographically last glob match, or ``None`` if nothing matches."""
        statuses = self._glob(pattern)
        return self._at(statuses[-1].getPath()) if statuses else None

    def _glob(self, pattern: str) -> Sequence:
        return self._fs.globStatus(self._path_class(self._path, pattern)) or []

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        temp_file = self.parent / f".{uuid4().hex}.tmp"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        """Delete recursively. Only use this on a uniquely named folder that the caller has just created."""
        self._fs.delete(self._path, True)
