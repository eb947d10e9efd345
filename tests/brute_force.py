"""Row-by-row reference implementations of ingestion and the validated load, used to verify the Spark jobs."""

import csv
import io
import re

import duckdb

from bankmart import schemas
from bankmart.definitions import get_definition_sql
from bankmart.functions.parsing import NULL_TOKENS
from bankmart.schemas import Table
from tests.support import arrow_table, connect, read_export


def staged_after_files(export_dir: str, feed: str) -> list[dict]:
    """Return a lookup feed's staging rows after upserting each valid file in delivery order."""
    table = schemas.FEEDS[feed]
    rows_by_key = {row[table.key]: row for row in read_export(export_dir, table)}
    files = [
        file
        for file in read_export(export_dir, schemas.FILE_ARCHIVE)
        if file["feed"] == feed
    ]
    for file in sorted(
        files, key=lambda file: (file["delivery_no"], file["file_path"])
    ):
        try:
            rows = parse_file(file["content"], table)
        except (ValueError, csv.Error):
            continue
        for row in rows:
            rows_by_key[row[table.key]] = rows_by_key.get(row[table.key], {}) | row
    return list(rows_by_key.values())


def parse_file(content: str, table: Table) -> list[dict]:
    """Parse CSV content into rows. Raise `ValueError` or `csv.Error` if the file must be rejected."""
    header, *records = filter(
        None, csv.reader(io.StringIO(content, newline=""), strict=True)
    )
    if table.key not in header or len(table.columns.keys() & header) < len(header):
        raise ValueError("header")
    rows = [
        {
            name: _convert(text, table.columns[name])
            for name, text in zip(header, record, strict=True)
        }
        for record in records
    ]
    if len({row[table.key] for row in rows} - {None}) < len(rows):
        raise ValueError("keys")
    return rows


def _convert(text: str, sql_type: str) -> str | int | None:
    if text in NULL_TOKENS:
        return None
    if sql_type == "string":
        return text
    limit = 2**31 if sql_type == "int" else 2**63
    if not (re.fullmatch(r" *[+-]?[0-9]+ *", text) and -limit <= int(text) < limit):
        raise ValueError("number")
    return int(text)


def connect_after_deliveries(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with all of the export's deliveries applied to its staging tables."""
    source_conn = connect(export_dir)
    result_conn = duckdb.connect()
    for feed, table in schemas.FEEDS.items():
        if feed in schemas.LINE_ARCHIVES:
            result_conn.register(
                table.name,
                source_conn.sql(get_definition_sql(f"ingest_{feed}")).to_arrow_table(),
            )
        else:
            result_conn.register(
                table.name, arrow_table(table, staged_after_files(export_dir, feed))
            )
    return result_conn


def connect_after_csv_round_trip(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Load the export's staging tables into DuckDB, converting null tokens to null as a CSV round trip would."""
    connection = duckdb.connect()
    for table in schemas.STAGING_TABLES:
        rows = (
            {name: value for name, value in row.items() if value not in NULL_TOKENS}
            for row in read_export(export_dir, table)
        )
        connection.register(table.name, arrow_table(table, rows))
    return connection


def with_star_schema(
    connection: duckdb.DuckDBPyConnection,
) -> duckdb.DuckDBPyConnection:
    """Create the six warehouse tables, excluding rows with domain or foreign key violations."""
    connection.execute(
        f"CREATE TABLE violations AS {get_definition_sql('domain_violations')}"
    )
    for table, source in schemas.STAGING_BY_TABLE.items():
        source_names = (
            [source.name, schemas.STG_LABELS.name]
            if table is schemas.FACT
            else [source.name]
        )
        conditions = [
            f"{table.key} NOT IN (SELECT key_value FROM violations WHERE table_name IN {source_names})"
        ] + [
            f"({parent.key} IS NULL OR {parent.key} IN (SELECT {parent.key} FROM {parent.name}))"
            for parent in schemas.PARENTS[table]
        ]
        load_sql = get_definition_sql(f"load_{table.name}")
        connection.execute(
            f"CREATE TABLE {table.name} AS FROM ({load_sql}) WHERE {' AND '.join(conditions)}"
        )
    return connection
