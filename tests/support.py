"""Helpers for building small tables and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from bankmart import schemas
from bankmart.schemas import Table
from bankmart.sources.scratch import SHARED_FOLDER_SETTING

INPUT_TABLES = (
    *schemas.STAGING_TABLES,
    *schemas.LINE_ARCHIVES.values(),
    schemas.FILE_ARCHIVE,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from input rows. Missing columns are null; decimal columns accept any number."""
    rows, columns = list(rows), {}
    for name, sql_type in table.columns.items():
        values = [row.get(name) for row in rows]
        if sql_type.startswith("decimal"):
            arrow_type = pa.decimal128(
                *map(int, sql_type[len("decimal(") : -1].split(","))
            )
            columns[name] = pa.array(
                [None if value is None else Decimal(str(value)) for value in values],
                arrow_type,
            )
        else:
            columns[name] = pa.array(values, _ARROW_TYPES[sql_type])
    return pa.table(columns)


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows), table.ddl)


def write_export(export_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write all input tables as a Parquet export, leaving unspecified tables empty."""
    export_dir.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            arrow_table(table, rows_by_table.pop(table.name, [])),
            export_dir / f"{table.name}.parquet",
        )
    assert not rows_by_table
    return str(export_dir)


def read_export(export_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{export_dir}/{table.name}.parquet").to_pylist()


def posting(transaction_id: int, second: int = 0, **values) -> dict:
    """Build a staging row: by default a successful debit on account 1, `second` seconds into 1 March 2024."""
    timestamp = datetime(2024, 3, 1) + timedelta(seconds=second)
    return {
        "transaction_id": transaction_id,
        "account_id": 1,
        "customer_id": 1,
        "branch_id": 1,
        "channel_id": 1,
        "transaction_date": str(timestamp.date()),
        "transaction_at": str(timestamp),
        "transaction_type": "DEBIT",
        "amount": 100,
        "status": "SUCCESS",
    } | values


def connect(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the export."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{export_dir}/{table.name}.parquet'"
        )
    return connection


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def row_multiset(data: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return rows as a multiset for order-independent comparison."""
    return Counter(
        collect_tuples(data) if isinstance(data, DataFrame | pa.Table) else data
    )


def assert_matches_sql(
    result: DataFrame | pa.Table, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    """Assert that column names, types and rows match the query result, with a small tolerance for floats only."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = connection.sql(query).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )

    def non_float_sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    actual_rows = row_multiset(actual)
    expected_rows = row_multiset(expected)
    unexpected = sorted(
        (actual_rows - expected_rows).elements(), key=non_float_sort_key
    )
    missing = sorted((expected_rows - actual_rows).elements(), key=non_float_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-12)
    return value == other


@contextmanager
def leaving_no_scratch(spark: SparkSession) -> Iterator[None]:
    """Assert that the shared scratch directory contains the same files before and after the block."""

    def list_files() -> set[Path]:
        return set(
            filter(Path.is_file, Path(spark.conf.get(SHARED_FOLDER_SETTING)).rglob("*"))
        )

    files_before = list_files()
    yield
    assert list_files() == files_before


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
