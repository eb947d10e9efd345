"""Read and write CSV feeds with header rows.

In a feed directory, `customers.csv` is the initial delivery of the `customers` feed, and the entries in
`customers/` are later deliveries, in natural sort order by name. A delivery is a single file or a directory
of files with the same header. Files are opened only on executors, and large files are read by multiple tasks.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.parsing import nullify_missing_values
from bankmart.sources.files import FileSystem, literal_path
from bankmart.sources.quoting import (
    is_complete_record,
    join_continued_lines,
    split_fields,
)
from bankmart.sources.scratch import Scratch, scratch_path

RAGGED = "_ragged"
MALFORMED = "_malformed"

# If unset, `charToEscapeQuoteEscaping` defaults to NUL, so NUL characters in values would be doubled.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
}


@dataclass(frozen=True)
class Delivery:
    """A batch of files accepted or rejected as a unit. The fingerprint changes if any file changes."""

    name: str
    path: str
    fingerprint: str


@dataclass(frozen=True)
class Header:
    """The column names shared by all files in a delivery, or a validation error in `fault`."""

    names: tuple[str, ...] = ()
    fault: str | None = None


NO_HEADER = Header(fault="there is no header")


def find_deliveries(spark: SparkSession, feed_dir: str, feed: str) -> list[Delivery]:
    """List a feed's deliveries in ingestion order."""
    fs = FileSystem(spark, feed_dir)
    later_paths = {
        f"{feed}/{path.rpartition('/')[2]}": path
        for path in fs.matching(feed_dir, f"{feed}/[^._]*")
    }
    paths = {f"{feed}.csv": path for path in fs.matching(feed_dir, f"{feed}.csv")}
    paths |= {
        name: later_paths[name] for name in sorted(later_paths, key=_natural_sort_key)
    }
    if not paths:
        return []

    # The `content` column is never selected, so this scan lists files without opening them.
    listing = spark.read.load(
        list(map(literal_path, paths.values())), "binaryFile", recursiveFileLookup=True
    )
    name, path = next(iter(paths.items()))
    relative_path = F.substr("path", F.lit(len(path) - len(name) + 1))
    delivery_name = F.regexp_substr(relative_path, F.lit(f"{feed}(.csv|/[^/]+)"))
    fingerprint = F.expr(
        "hex(bit_xor(xxhash64(_metadata.file_name, length, modificationTime)))"
    )
    fingerprints = dict(listing.groupBy(delivery_name).agg(fingerprint).collect())
    return [
        Delivery(name, path, fingerprints.get(name, "")) for name, path in paths.items()
    ]


def read_lines(spark: SparkSession, paths: Mapping[int, str]) -> DataFrame:
    """Read numbered deliveries as physical lines (see `quoting`). Materialize the result to keep `row` stable."""
    return spark.read.text(
        list(map(literal_path, paths.values())), lineSep="\n"
    ).select(
        F.expr("monotonically_increasing_id() AS row"),
        _delivery_no(spark, paths),
        *map(
            F.expr,
            [
                "_metadata.file_path AS file",
                "_metadata.file_block_start AS split",
                "value AS text",
            ],
        ),
    )


def read_records(
    lines: DataFrame, scratch: Scratch
) -> tuple[dict[int, Header], DataFrame]:
    """Return each non-empty delivery's header and the non-blank data records. `lines` must be materialized."""
    text = F.col("text")
    is_blank = F.expr(r"text IN ('', '\r')")
    summaries = {
        summary.delivery_no: summary
        for summary in lines.filter(~is_blank)
        .groupBy("delivery_no", "file")
        .agg(
            F.min(F.struct("split", "row", text)).alias("header"),
            F.bool_and(is_complete_record(text)).alias("is_plain"),
        )
        .withColumn("names", split_fields(F.col("header.text")))
        .groupBy("delivery_no")
        .agg(
            F.min("names").alias("names"),
            F.expr("min(names) = max(names) AS is_shared"),
            F.bool_and(is_complete_record(F.col("header.text"))).alias("is_sound"),
            F.bool_and("is_plain").alias("is_plain"),
            F.expr("array_join(collect_list(header.row), ',') AS header_rows"),
        )
        .collect()
    }

    # Skip multiline reassembly for deliveries in which every line is a complete record.
    if multiline_deliveries := [
        delivery_no
        for delivery_no, summary in summaries.items()
        if not summary.is_plain
    ]:
        is_multiline = F.col("delivery_no").isin(multiline_deliveries)
        lines = lines.filter(~is_multiline).union(
            join_continued_lines(lines.filter(is_multiline), scratch)
        )
    # Filtering on collected header row IDs avoids a join. One ID per file is far smaller than Spark's scan metadata.
    header_row_ids = ", ".join(
        ["-1", *(summary.header_rows for summary in summaries.values())]
    )
    records = lines.filter(~is_blank).filter(f"row NOT IN ({header_row_ids})")
    return {
        delivery_no: _build_header(summary)
        for delivery_no, summary in summaries.items()
    }, records


def parse_fields(records: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Replace `text` with one raw string column per name. All records must share the same header.

    `MALFORMED` flags records with invalid quoting, and `RAGGED` flags those with too few or too many fields.
    """
    text = F.col("text")
    # Using a generator (explode) stops Spark from re-splitting the text for every field a downstream filter reads.
    parsed = records.withColumns(
        {
            MALFORMED: ~is_complete_record(text),
            "fields": F.explode(F.array(split_fields(text))),
        }
    )
    passthrough_columns = [name for name in records.columns if name != "text"]
    field_exprs = (
        f"get(fields, {index}) AS `{name}`" for index, name in enumerate(column_names)
    )
    is_ragged = f"size(fields) != {len(column_names)} AS {RAGGED}"
    return parsed.selectExpr(*passthrough_columns, MALFORMED, is_ragged, *field_exprs)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read one delivery as string columns named by its header, with null tokens as null. Fail on invalid records."""
    scratch = Scratch(spark, scratch_path(spark, "lines"))
    headers, records = read_records(
        scratch.materialize(read_lines(spark, {0: path})), scratch
    )
    header = headers.get(0, NO_HEADER)
    if header.fault:
        raise ValueError(f"{path}: {header.fault}")
    validity_check = F.assert_true(
        ~F.col(RAGGED) & ~F.col(MALFORMED),
        f"{path} has a record that does not match its header",
    )
    parsed = parse_fields(records, header.names).filter(validity_check.isNull())
    return parsed.select(
        *(nullify_missing_values(name).alias(name) for name in header.names)
    )


def write_feed(rows: DataFrame, path: str, delivery_column: str | None = None) -> None:
    """Write CSV files to a new directory, with booleans as `True` or `False` and nulls as empty fields.

    If `delivery_column` is given, the output is partitioned by it and each partition is a separate delivery.
    """
    writer = rows.selectExpr(
        *(_csv_field_sql(name, sql_type) for name, sql_type in rows.dtypes)
    ).write.options(**_CSV_OPTIONS)
    if delivery_column:
        writer = writer.partitionBy(delivery_column)
    writer.csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def _build_header(summary: Row) -> Header:
    if not summary.is_sound:
        return Header(fault="the header is malformed")
    if not summary.is_shared:
        return Header(fault="the files have different headers")
    if len(set(summary.names)) < len(summary.names):
        return Header(fault="the header repeats a name")
    return Header(tuple(summary.names))


def _delivery_no(spark: SparkSession, paths: Mapping[int, str]) -> Column:
    """Return a column that maps each input file's path to its delivery number."""
    file_path = F.col("_metadata.file_path")
    fs = FileSystem(spark, next(iter(paths.values())))
    uris = {number: fs.uri(path) for number, path in paths.items()}
    matches = (
        F.when(file_path.startswith(f"{uri}/") | (file_path == uri), number)
        for number, uri in uris.items()
    )
    unmatched_file_error = F.raise_error(
        F.concat(file_path, F.lit(" belongs to no delivery"))
    )
    return F.coalesce(*matches, unmatched_file_error).alias("delivery_no")


def _csv_field_sql(name: str, sql_type: str) -> str:
    cast_expr = f"CAST(`{name}` AS string)"
    return (
        f"initcap({cast_expr}) AS `{name}`"
        if sql_type == "boolean"
        else f"{cast_expr} AS `{name}`"
    )


def _natural_sort_key(name: str) -> tuple[list[str | int], str]:
    """Return a key that sorts `week_9` before `week_10`. A number that follows `=` may be negative."""
    tokens = re.split(r"((?<==)-\d+|\d+)", name)
    return [
        int(token) if index % 2 else token for index, token in enumerate(tokens)
    ], name
