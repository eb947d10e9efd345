"""Read and write web archives (WARC 1.1, ISO 28500) with payload deduplication.

Only headers are shuffled by payload digest. One record per digest becomes the `response`, and the others become
`revisit` records that reference it and have no payload. On read, the same join resolves the revisits.
"""

import gzip
import io
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bankmart.llm.arrays import MEGABYTE, byte_lengths, slice_by_size
from bankmart.llm.binary_files import read_files, write_chunks
from bankmart.operators.lookup import join_lookups
from bankmart.sources.scratch import materialize, temporary_scratch

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MISSING_URL = "about:blank"

# Base32 alphabets used by Spark's `conv` and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

# Characters allowed in a URI besides letters and digits. Everything else is percent-encoded.
_URI_SAFE_CHARS = "!#$%&'()*+,-./:;=?@[]_~"

_BATCH_BYTES = 8 * MEGABYTE
_HEADER_BYTES = 512
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "captured_at": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(digits, _SPARK_DIGITS, _BASE32_DIGITS)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: Column | None = None,
    archive_bytes: int = 64 * MEGABYTE,
) -> None:
    """Write rows of `page_id`, `url` and `html` to a new folder as WARC records, one gzip member per record.

    Among identical payloads of at least `min_revisit_bytes`, the page with the largest id becomes the response and
    the others become revisits. Smaller payloads are always responses. `archive_bytes` is the approximate maximum
    uncompressed archive size. All headers are newly generated. `captured_at` supplies their timestamps as strings
    like `2024-05-06T07:08:09Z` and defaults to the current time.

    A null `html` becomes an empty payload, a null `url` becomes `about:blank`, and a null id sorts lowest. Rows that
    match on these columns and the timestamp are deduplicated, and other columns are ignored. Empty input produces
    no records.
    """
    spark = pages.sparkSession
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = _build_captures(pages, F.coalesce(F.lit(captured_at), F.lit(now)))
    with temporary_scratch(spark) as scratch:
        headers = scratch.materialize(
            captures.withColumn("payload_bytes", F.length("payload")).drop("payload")
        )
        dedup_candidates = headers.where(F.col("payload_bytes") >= min_revisit_bytes)
        originals = scratch.materialize(
            dedup_candidates.groupBy("digest")
            .agg(
                F.max(F.struct("page_id", "record_id", "url", "date")).alias(
                    "original"
                ),
                F.count("*").alias("copies"),
            )
            .where("copies > 1")
        )
        revisits = (
            join_lookups(dedup_candidates, {"digest": originals}, row_id="record_id")
            .where("record_id != original.record_id")
            .select("record_id", "original")
            .distinct()
        )
        (total_bytes,) = headers.agg(
            F.zeroifnull(F.sum(F.col("payload_bytes") + _HEADER_BYTES))
        ).first()
        num_archives = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            total_bytes // archive_bytes + 1,
        )
        records = (
            captures.repartition(num_archives, "record_id")
            .dropDuplicates(["record_id"])
            .join(revisits, "record_id", "left")
            .withColumn("payload", F.when(F.col("original").isNull(), F.col("payload")))
        )
        write_chunks(
            records.mapInArrow(_serialize_batches, "chunk binary"), folder, b"\0"
        )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records from a folder of plain or gzipped archives, skipping other record types.

    The columns are `page_id`, `url`, `record_id`, `record_type`, `captured_at`, `payload_digest` and `payload`. A
    revisit has a null payload and takes its digest from its header. A corrupt archive fails the read.
    """
    records = read_files(spark, folder).mapInArrow(
        _parse_archives, from_arrow_schema(_RECORDS_SCHEMA)
    )
    return records.withColumn(
        "payload_digest", F.coalesce(payload_digest(F.col("payload")), "payload_digest")
    )


def resolve_revisits(records: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Add `payload_bytes`, the full payload size, and `refers_to`, the page id of a revisit's response.

    A revisit resolves to the response with the same digest and the largest id; unmatched revisits get nulls.
    `with_payloads` keeps `payload` and populates it for revisits. Otherwise only headers are materialized and shuffled.
    """
    payload_cols = ["payload_bytes", "payload"] if with_payloads else ["payload_bytes"]
    header_cols = [name for name in _RECORDS_SCHEMA.names if name != "payload"]
    records_with_size = records.withColumn(
        "payload_bytes", F.length("payload").cast("bigint")
    )
    materialized = materialize(records_with_size.select(*header_cols, *payload_cols))
    responses, revisits = (
        materialized.where(F.col("record_type") == kind)
        for kind in ("response", "revisit")
    )
    originals = materialize(
        responses.groupBy("payload_digest")
        .agg(
            F.max(F.struct(F.col("page_id").alias("refers_to"), *payload_cols)).alias(
                "original"
            )
        )
        .join(
            revisits.select("payload_digest").distinct(), "payload_digest", "left_semi"
        )
        .select("payload_digest", "original.*")
    )
    resolved = join_lookups(
        revisits.select(header_cols),
        {"payload_digest": originals},
        "left",
        row_id="record_id",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_revisit_bytes: int = 0
) -> None:
    """Rewrite archives to deduplicate payloads across crawls.

    Each record keeps its page id, URL and timestamp, and gets new HTTP headers. An unresolved revisit raises an error.
    """
    pages = resolve_revisits(read_records(spark, source), with_payloads=True)
    missing_response_error = F.raise_error(
        F.concat(F.lit("no response for the revisit "), "record_id")
    )
    restored = pages.withColumn("html", F.coalesce("payload", missing_response_error))
    write_archives(restored, target, min_revisit_bytes, F.col("captured_at"))


def _build_captures(pages: DataFrame, date: Column) -> DataFrame:
    """Build capture records. Each id is a name-based UUID of the content, so task retries write the same id."""
    content_hash = F.md5(F.to_json(F.struct("page_id", "url", "date", "digest")))
    uuid = F.regexp_replace(
        content_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    return (
        pages.select(
            F.col("page_id").cast("bigint"),
            F.col("url").cast("string"),
            date.alias("date"),
            payload,
        )
        .withColumn("digest", payload_digest(F.col("payload")))
        .withColumn("record_id", uuid)
    )


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slice_by_size(byte_lengths(batch["payload"]), _BATCH_BYTES):
            members = (
                gzip.compress(_serialize_record(record), 4, mtime=0)
                for record in batch[part].to_pylist()
            )
            # Chunks must end in a zero byte. A gzip member ends with the high byte of its uncompressed size,
            # which is nonzero at 16 MB and above, so append an empty member in that case.
            chunks = [
                member + gzip.compress(b"", mtime=0) if member[-1] else member
                for member in members
            ]
            yield pa.record_batch({"chunk": chunks})


def _serialize_record(record: dict) -> bytes:
    payload = record["payload"] or b""
    original = record["original"]
    length_header = b"" if original else b"Content-Length: %d\r\n" % len(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        + length_header
        + b"\r\n"
        + payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": record["date"],
        "WARC-Target-URI": quote(record["url"] or MISSING_URL, _URI_SAFE_CHARS),
        "WARC-Page-ID": record["page_id"],
        "WARC-Payload-Digest": f"sha1:{record['digest']}",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": quote(
                original["url"] or MISSING_URL, _URI_SAFE_CHARS
            ),
            "WARC-Refers-To-Date": original["date"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for name, content in zip(batch["file"].to_pylist(), batch["content"]):
            stream = io.BytesIO(content.as_py())
            is_gzipped = stream.getbuffer()[:2] == b"\x1f\x8b"
            for record in _parse_records(
                name, gzip.GzipFile(fileobj=stream) if is_gzipped else stream
            ):
                buffer.append(record)
                buffered_bytes += _HEADER_BYTES + len(record["payload"] or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORDS_SCHEMA)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORDS_SCHEMA)


def _parse_records(file: str, stream: BinaryIO) -> Iterator[dict]:
    """Parse response and revisit records. Blocks are read by Content-Length, so payloads may contain WARC headers."""
    for version in filter(bytes.strip, iter(stream.readline, b"")):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"{file}: expected a WARC record, found {version[:40]!r}")
        lines = (
            line.decode().partition(":")
            for line in iter(lambda: stream.readline().strip(), b"")
        )
        fields = {name.lower(): value.strip() for name, _, value in lines}
        block = stream.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError(f"{file}: the last record is cut short")
        if fields["warc-type"] in ("response", "revisit"):
            is_http = fields.get("content-type", "").startswith("application/http")
            payload = block.partition(b"\r\n\r\n")[2] if is_http else block
            yield {
                "page_id": (
                    int(fields["warc-page-id"]) if "warc-page-id" in fields else None
                ),
                "url": fields.get("warc-target-uri"),
                "record_id": fields["warc-record-id"],
                "record_type": fields["warc-type"],
                "captured_at": fields["warc-date"],
                "payload_digest": fields.get("warc-payload-digest", "")
                .rpartition(":")[2]
                .upper()
                or None,
                "payload": payload if fields["warc-type"] == "response" else None,
            }
