"""Path operations on any file system that Spark is configured for."""

from __future__ import annotations

import json
import uuid
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through Hadoop's FileSystem API. Intended for metadata, not bulk data."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rstrip("/").rpartition("/")[2]

    @cached_property
    def _path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _fs(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def unique_child(self, prefix: str) -> Location:
        """Return a child path with a UUID suffix, so that it cannot collide with other runs."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory. False for a glob pattern."""
        return self._fs.isDirectory(self._path)

    def matches_any(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches any file or directory."""
        return len(self._fs.globStatus(self._path) or ()) > 0

    def names(self) -> list[str]:
        """Return the sorted entry names of this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._fs.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_json(self) -> Any:
        """Read and deserialize a file written by ``write_json``."""
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Atomically write ``value`` to this path as JSON. Never overwrites an existing file."""
        temp_file = Location(
            self.spark, self._path.getParent().toString()
        ).unique_child("_draft")
        stream = self._fs.create(temp_file._path)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        temp_file.move_to(self)
