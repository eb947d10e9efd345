"""File metadata operations via the Hadoop API, supporting any file system that Spark can read."""

from __future__ import annotations

import functools
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """A wrapper around the Hadoop file system for `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path, self._paths_of, self._as_sequence = _java_members(spark._jvm)
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def matching(self, base_dir: str, pattern: str) -> list[str]:
        """List the paths under `base_dir` that match a glob pattern."""
        statuses = self._fs.globStatus(
            self._path(f"{literal_path(base_dir)}/{pattern}")
        )
        # Concatenate the paths in the JVM, because fetching them individually takes several Py4J calls each.
        return (
            self._as_sequence(self._paths_of(statuses)).mkString("\n").splitlines()
            if statuses
            else []
        )

    def uri(self, path: str) -> str:
        """Return the fully qualified URI in the format Spark uses for `_metadata.file_path`."""
        return (
            self._path(self._fs.makeQualified(self._path(path)).toString())
            .toUri()
            .toString()
        )

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a path."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def move(self, source: str, target: str) -> None:
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def make_marker(self, path: str) -> None:
        """Create an empty marker file, which is an atomic operation on any file system."""
        self._fs.create(self._path(path), False).close()

    @contextmanager
    def temporary_folder(self, parent_dir: str) -> Iterator[str]:
        """Create a uniquely named subdirectory of `parent_dir` and delete only that subdirectory on exit."""
        temp_dir = f"{parent_dir}/temporary-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._path(temp_dir), True)


@functools.cache
def _java_members(jvm: object) -> tuple:
    """Resolve and cache the JVM members, because each segment of a dotted name costs a Py4J call."""
    hadoop = jvm.org.apache.hadoop.fs
    return hadoop.Path, hadoop.FileUtil.stat2Paths, jvm.scala.Predef.genericWrapArray
