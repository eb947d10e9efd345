"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bankmart.sources.files import FileSystem, literal_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCOPE_FOLDER: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory on shared storage."""
    return f"{_current_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and read it back. The table lasts until its `scratch_scope`, if any, exits.

    This truncates lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics: in a join, the result is broadcast only if it is small, and otherwise gets a plain
    shuffle, which adaptive query execution needs in order to split skewed partitions.
    """
    return Scratch(df.sparkSession, _current_folder(df.sparkSession)).materialize(df)


@dataclass(frozen=True)
class Scratch:
    """A directory for scratch tables."""

    spark: SparkSession
    folder: str

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write `df` to a table in this directory and read it back. See the module-level `materialize`."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(literal_path(path))

    def read_all(self, schema: StructType | str) -> DataFrame:
        """Read all tables in this directory in one scan, so a loop's query plan does not grow with each iteration."""
        return self.spark.read.schema(schema).parquet(
            literal_path(self.folder), recursiveFileLookup=True
        )


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a temporary `Scratch` whose tables are deleted when the `with` block exits."""
    parent_dir = _current_folder(spark)
    with FileSystem(spark, parent_dir).temporary_folder(parent_dir) as temp_dir:
        yield Scratch(spark, temp_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch data created by jobs in the `with` block on exit. Save their results inside the block."""
    with temporary_scratch(spark) as scratch:
        token = _SCOPE_FOLDER.set(scratch.folder)
        try:
            yield
        finally:
            _SCOPE_FOLDER.reset(token)


def _current_folder(spark: SparkSession) -> str:
    return (
        _SCOPE_FOLDER.get()
        or f"{_shared_folder(spark)}/bankmart-{spark.sparkContext.applicationId}"
    )


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_folder()


@functools.cache
def _local_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="bankmart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"
