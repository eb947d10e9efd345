"""Versioned Parquet tables with primary keys, stored under a root directory.

Spark cannot update Parquet in place, and an interrupted overwrite loses the table. Each write therefore
goes to a new version directory, which is committed once Spark writes its `_SUCCESS` marker:

    stg_accounts/0000000001-full      a full snapshot; the first may also be `empty` or a `seed`
    stg_accounts/0000000002-append    rows with new keys
    stg_accounts/0000000003-upsert    rows that replace or delete earlier rows with the same key

Reads merge the latest snapshot with the deltas written after it. The cost of a write is proportional to
the rows written, and an interrupted write has no effect. Each table supports one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from bankmart.operators.keyed import KeyFilter, anti_join_keys
from bankmart.schemas import Table
from bankmart.sources.files import FileSystem, literal_path
from bankmart.sources.scratch import scratch_path
from bankmart.sources.writing import compressed_writer, unsorted_writes

_FOLDER = re.compile(r".*/(\d{10})-(empty|seed|full|append|upsert)(?:-batch(\d+))?")
_DELETED = "_deleted"


@dataclass(frozen=True)
class _TableVersion:
    path: str
    number: int
    kind: str
    batch_id: int | None


class PendingWrite(NamedTuple):
    """Uncommitted `rows` and an `adopt` callback that commits one partition as a snapshot or an upsert."""

    rows: DataFrame
    adopt: Callable[..., None]


class TableStore:
    """Reads and writes the versioned tables under a root directory.

    Streaming queries pass a `batch_id` to make writes idempotent: a batch that is already committed,
    such as one replayed after a restart, is skipped.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)

    def exists(self, table: Table) -> bool:
        return bool(self._current(table))

    def version(self, table: Table) -> int:
        """Return the latest committed version number, or 0 if the table does not exist."""
        return max((version.number for version in self._current(table)), default=0)

    def last_batch(self, table: Table) -> int | None:
        return _last_batch_id(self._current(table))

    def read(self, table: Table, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, by default the latest. Later writes do not affect the result."""
        base, deltas = _split_base_and_deltas(self._current(table, version))
        if not base:
            raise FileNotFoundError(f"no table {table.name} in {self.root}")
        df = self._scan(table, base)
        if not deltas:
            return df.select(*table.columns) if table.partition_by else df
        changed_keys = self._scan(table, deltas).select(*table.keys)
        return anti_join_keys(df, changed_keys, table.keys).unionByName(
            _drop_tombstones(self._latest(table, deltas))
        )

    def read_keys(
        self, table: Table, key_filter: KeyFilter, version: int | None = None
    ) -> DataFrame:
        """Read the rows matching a filter from `build_key_filter`, applying it before deltas are merged in."""
        base, deltas = _split_base_and_deltas(self._current(table, version))
        if not deltas:
            return key_filter(self.read(table, version))
        unchanged = key_filter(self._scan(table, base)).join(
            self._scan(table, deltas), table.keys, "left_anti"
        )
        return unchanged.unionByName(
            key_filter(_drop_tombstones(self._latest(table, deltas)))
        )

    def read_or_empty(self, table: Table) -> DataFrame:
        return self.read(table) if self.exists(table) else self._scan(table, [])

    def read_seed(self, table: Table) -> DataFrame:
        """Read the rows that the table was seeded with, if any."""
        return self._scan(table, self._versions(table, "*-seed/_SUCCESS"))

    def written_keys(self, table: Table, since: int) -> DataFrame:
        """Return the keys inserted, updated or deleted after version `since`. May contain duplicates."""
        versions = [
            version
            for version in self._versions(table, "*/_SUCCESS")
            if version.number > since
        ]
        if any(version.kind == "full" for version in versions):
            versions += self._current(table, since)
        return self._scan(table, versions).select(*table.keys)

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            self._write(table, self._scan(table, []), "empty", None)

    def seed(self, table: Table, df: DataFrame) -> None:
        """Initialize the table from `df` if it does not exist."""
        if not self.exists(table):
            self._write(table, df, "seed", None)

    def replace(
        self, table: Table, df: DataFrame, batch_id: int | None = None
    ) -> DataFrame:
        """Overwrite the table with `df` and return it as read back from storage."""
        if batch_id is None or _is_new_batch(batch_id, self._current(table)):
            self._write(table, df, "full", batch_id)
        return self.read(table)

    def append(self, table: Table, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows. The caller must ensure that their keys are not already in the table."""
        self._change(table, df, "append", batch_id)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        batch_id: int | None = None,
        deletes: Column | None = None,
    ) -> None:
        """Insert or update rows by key. Where `deletes` is true, delete the key instead."""
        if deletes is not None:
            df = df.withColumn(_DELETED, F.when(deletes, True))
        self._change(table, df, "upsert", batch_id)

    @contextmanager
    def draft(
        self, table: Table, df: DataFrame, partition_column: str
    ) -> Iterator[PendingWrite]:
        """Write unvalidated rows, partitioned by `partition_column`, to a directory that is removed on exit.

        `df` must have the table's columns with matching types, and may have extra columns. One partition can
        then be committed to the table without rewriting its data.
        """
        with self._files.temporary_folder(f"{self.root}/{table.name}") as temp_dir:
            with unsorted_writes(df.sparkSession):
                _writer(df).parquet(f"{temp_dir}/rows", partitionBy=partition_column)

            def commit(partition_value: object, is_whole_table: bool) -> None:
                is_whole_table |= all(
                    version.kind == "empty" for version in self._current(table)
                )
                target = self._next_folder(
                    table, "full" if is_whole_table else "upsert", None
                )
                self._files.make_folder(
                    source := f"{temp_dir}/rows/{partition_column}={partition_value}"
                )
                self._files.move(source, target)
                self._files.make_marker(f"{target}/_SUCCESS")

            yield PendingWrite(
                self.spark.read.schema(df.schema).parquet(
                    literal_path(f"{temp_dir}/rows")
                ),
                commit,
            )

    def compact(self, table: Table) -> None:
        """Compact the snapshot and its deltas into one version, sorted by key to enable data skipping."""
        if len(current := self._current(table)) > 1:
            self._write(
                table,
                self.read(table).orderBy(*table.keys),
                "full",
                _last_batch_id(current),
            )

    def superseded(self) -> Iterator[str]:
        """Yield all version directories that new readers no longer need. Deletion is left to a retention policy."""
        for table_dir in sorted(self._files.matching(self.root, "[^._]*")):
            table = Table(table_dir.rpartition("/")[2], {})
            if current := self._current(table):
                older = (
                    version
                    for version in self._versions(table, "*")
                    if version.number < current[-1].number
                )
                yield from (
                    version.path
                    for version in older
                    if version not in current and version.kind != "seed"
                )

    def _change(
        self, table: Table, df: DataFrame, kind: str, batch_id: int | None
    ) -> None:
        if table.partition_by:
            raise ValueError(
                f"{table.name} is partitioned and can only be replaced whole"
            )
        current = self._current(table)
        if all(version.kind == "empty" for version in current):
            self._write(table, _drop_tombstones(df), "full", batch_id)
        elif batch_id is None or _is_new_batch(batch_id, current):
            self._write(table, df, kind, batch_id)

    def _write(
        self, table: Table, df: DataFrame, kind: str, batch_id: int | None
    ) -> None:
        writer = _writer(
            (_change_schema(table) if _DELETED in df.columns else table).conform(df)
        )
        writer.parquet(
            self._next_folder(table, kind, batch_id),
            partitionBy=list(table.partition_by) or None,
        )

    def _next_folder(self, table: Table, kind: str, batch_id: int | None) -> str:
        number = (
            max((version.number for version in self._versions(table, "*")), default=0)
            + 1
        )
        return f"{self.root}/{table.name}/{number:010d}-{kind}" + (
            "" if batch_id is None else f"-batch{batch_id}"
        )

    def _scan(self, table: Table, versions: list[_TableVersion]) -> DataFrame:
        if not versions:
            nulls = ", ".join(
                f"CAST(NULL AS {sql_type}) AS `{name}`"
                for name, sql_type in table.columns.items()
            )
            return self.spark.sql(f"SELECT {nulls} LIMIT 0")
        return self.spark.read.schema(table.ddl).parquet(
            *(literal_path(version.path) for version in versions)
        )

    def _latest(self, table: Table, versions: list[_TableVersion]) -> DataFrame:
        """Return the latest change for each key across `versions`, including tombstones."""
        df = self._scan(_change_schema(table), versions)
        if len(versions) == 1:
            return df
        version_number = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -2), "-", 1
        )
        key_window = Window.partitionBy(*table.keys).orderBy(F.desc("_version"))
        return (
            df.withColumn("_version", version_number.cast("bigint"))
            .withColumn("_age", F.row_number().over(key_window))
            .filter(F.col("_age") == 1)
            .select(*df.columns)
        )

    def _versions(self, table: Table, pattern: str) -> list[_TableVersion]:
        paths = sorted(self._files.matching(f"{self.root}/{table.name}", pattern))
        matches = filter(
            None, (_FOLDER.fullmatch(path.removesuffix("/_SUCCESS")) for path in paths)
        )
        return [
            _TableVersion(
                match[0], int(match[1]), match[2], int(match[3]) if match[3] else None
            )
            for match in matches
        ]

    def _current(
        self, table: Table, max_version: int | None = None
    ) -> list[_TableVersion]:
        """Return the latest committed snapshot and its deltas as of `max_version`, oldest first."""
        current = []
        for version in self._versions(table, "*/_SUCCESS"):
            if max_version is not None and version.number > max_version:
                break
            if version.kind not in ("append", "upsert"):
                current.clear()
            current.append(version)
        return current


def open_store(spark: SparkSession, root: str | None = None) -> TableStore:
    """Open the store at `root`, or an empty store in scratch space if no path is given."""
    return TableStore(spark, root or scratch_path(spark, "warehouse"))


def _writer(df: DataFrame) -> DataFrameWriter:
    return compressed_writer(df).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def _change_schema(table: Table) -> Table:
    """Return the table schema plus a tombstone flag, which is null unless the row deletes its key."""
    return Table(table.name, {**table.columns, _DELETED: "boolean"}, table.key_width)


def _split_base_and_deltas(
    versions: list[_TableVersion],
) -> tuple[list[_TableVersion], list[_TableVersion]]:
    """Split versions at the first upsert into a base that can be scanned directly and deltas to merge."""
    base = list(takewhile(lambda version: version.kind != "upsert", versions))
    return base, versions[len(base) :]


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return (
        df.filter(F.col(_DELETED).isNull()).drop(_DELETED)
        if _DELETED in df.columns
        else df
    )


def _last_batch_id(versions: list[_TableVersion]) -> int | None:
    return max(
        (version.batch_id for version in versions if version.batch_id is not None),
        default=None,
    )


def _is_new_batch(batch_id: int, versions: list[_TableVersion]) -> bool:
    last_batch_id = _last_batch_id(versions)
    return last_batch_id is None or batch_id > last_batch_id
