"""Paths on any Hadoop-compatible file system: HDFS, an object store or a shared disk."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Spark's readers ignore names that start with an underscore or a dot.
VISIBLE_FILES_GLOB = "[!_.]*"

_GLOB_METACHARACTERS = re.compile(r"([*?\[\]{}\\])")


@dataclass(frozen=True)
class StoragePath:
    """A fully qualified path with metadata operations that Spark's readers and writers lack."""

    uri: str
    _file_system: Any = field(repr=False, compare=False)
    _path_class: Any = field(repr=False, compare=False)

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> StoragePath:
        """Resolve ``path`` by its URI scheme, falling back to the session's default file system."""
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = path_class(path)
        file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(
            file_system.makeQualified(hadoop_path).toString(), file_system, path_class
        )

    def __truediv__(self, name: str) -> StoragePath:
        return self.at(f"{self.uri.rstrip('/')}/{name}")

    def at(self, uri: str) -> StoragePath:
        """Return another path on the same file system."""
        return replace(self, uri=uri)

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        return self.at(self.uri.rpartition("/")[0])

    @property
    def pattern(self) -> str:
        """The URI with glob metacharacters escaped for Spark's readers."""
        return _GLOB_METACHARACTERS.sub(r"\\\1", self.uri)

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def count(self, glob: str = VISIBLE_FILES_GLOB) -> int:
        """Count the children whose names match ``glob``."""
        return len(self._matches(glob))

    def names(self, glob: str = VISIBLE_FILES_GLOB) -> list[str]:
        """Return the sorted names of the children that match ``glob``."""
        return sorted(status.getPath().getName() for status in self._matches(glob))

    def first_name(self, glob: str = VISIBLE_FILES_GLOB) -> str | None:
        """Return the first entry of ``names``, or None, without fetching the other names."""
        matches = self._matches(glob)
        return matches[0].getPath().getName() if len(matches) else None

    def find(self, glob: str) -> list[StoragePath]:
        """Return the sorted paths that match ``glob``, which may span several directory levels."""
        depth = glob.count("/") + 1
        split_paths = (
            status.getPath().toString().split("/") for status in self._matches(glob)
        )
        return [
            self / name
            for name in sorted("/".join(parts[-depth:]) for parts in split_paths)
        ]

    def size(self) -> int:
        """Return the total size in bytes of this path and everything under it."""
        return self._file_system.getContentSummary(self._path).getLength()

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def write_bytes(self, content: bytes) -> None:
        """Write a small payload to a new file."""
        with closing(self._file_system.create(self._path, False)) as stream:
            stream.write(content)

    def write_json(self, value: Any) -> None:
        """Write a small value to a new file as JSON."""
        self.write_bytes(json.dumps(value).encode() + b"\n")

    def read_json(self) -> Any:
        """Read a ``write_json`` value; return None if the file is missing or deleted mid-read."""
        if not self.exists():
            return None
        try:
            with closing(self._file_system.open(self._path)) as stream:
                return json.loads(stream.readLine())
        except Py4JJavaError:
            if self.exists():
                raise
            return None

    def create(self) -> None:
        """Create this directory, raising ``FileExistsError`` if the path already exists."""
        if self.exists():
            raise FileExistsError(self.uri)
        self._file_system.mkdirs(self._path)

    def delete(self) -> None:
        """Delete recursively. Use only on directories that the current job named and populated."""
        self._file_system.delete(self._path, True)

    @contextmanager
    def temporary(self) -> Iterator[None]:
        """Create this directory and delete it when the context exits."""
        self.create()
        try:
            yield
        finally:
            self.delete()

    def create_until_exit(self) -> None:
        """Create this directory and mark it for deletion when the application exits."""
        self.create()
        self._file_system.deleteOnExit(self._path)

    @property
    def _path(self) -> Any:
        return self._path_class(self.uri)

    def _matches(self, glob: str) -> Any:
        return (
            self._file_system.globStatus(self._path_class(f"{self.pattern}/{glob}"))
            or []
        )
