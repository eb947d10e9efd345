import base64
import gzip
import hashlib
import re
import zlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from bankmart.definitions import get_definition_sql
from bankmart.llm import jobs, warc
from tests.llm.corpus import connect, documents, with_clashing_columns
from tests.support import assert_matches_sql, row_multiset, collect_tuples

# Synthetic test inputs: a payload that mimics a WARC record and a URL that attempts header injection.
FAKE_RECORD_PAYLOAD = (
    "é\0\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
)
HEADER_INJECTION_URL = "http://example.org/a b\r\nWARC-Type: revisit"


def pages(spark, rows):
    return documents(spark, rows, "url").toDF("page_id", "html", "url")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def gzip_members(archive_dir) -> list[bytes]:
    members = []
    for remaining in (path.read_bytes() for path in archive_dir.glob("part-*")):
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    return list(filter(None, members))


def make_raw_record(record_type: str, block: bytes, *extra_headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <urn:{record_type}>",
        "WARC-Date: 2020-01-01T00:00:00Z",
    ]
    return (
        "\r\n".join(
            [*lines, *extra_headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def test_edge_case_pages_round_trip_with_deduplicated_payloads(
    spark, distributed, tmp_path
):
    rows = [
        (1, None, None),
        (2, "", HEADER_INJECTION_URL),
        (3, FAKE_RECORD_PAYLOAD, "u"),
        (None, FAKE_RECORD_PAYLOAD, "u"),
        (4, "x" * 17_000_000, "u"),
    ]
    rows += [
        (page_id, "<p>everywhere</p>", f"http://example.org/{page_id}")
        for page_id in range(10, 400)
    ]
    warc.write_archives(
        with_clashing_columns(pages(spark, rows + rows[2:3])), str(tmp_path / "out")
    )
    records_df = warc.resolve_revisits(
        warc.read_records(spark, str(tmp_path / "out")), with_payloads=True
    )

    revisit_targets = {1: 2, None: 3} | dict.fromkeys(range(10, 399), 399)
    payloads = {page_id: (html or "").encode() for page_id, html, _ in rows}
    assert row_multiset(
        records_df.select(
            "page_id", "payload", "payload_bytes", "payload_digest", "refers_to"
        )
    ) == row_multiset(
        (page_id, payload, len(payload), digest(payload), revisit_targets.get(page_id))
        for page_id, payload in payloads.items()
    )
    members = gzip_members(tmp_path / "out")
    assert (
        len(members) == len(rows)
        and sum(b"everywhere" in member for member in members) == 1
    )


def test_revisits_reference_responses_and_respect_min_payload_size(spark, tmp_path):
    rows = [
        (1, "long enough", "http://a/"),
        (2, "long enough", "http://b/"),
        (3, "tiny", "u"),
        (4, "tiny", "u"),
    ]
    warc.write_archives(
        pages(spark, rows), str(tmp_path / "out"), 5, F.lit("2024-05-06T00:00:00Z")
    )
    headers = {}
    for member in gzip_members(tmp_path / "out"):
        raw_header, _, block = member.decode().partition("\r\n\r\n")
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_header))
        assert (
            raw_header.startswith("WARC/1.1\r\n")
            and block[int(fields["Content-Length"]) :] == "\r\n\r\n"
        )
        headers[int(fields["WARC-Page-ID"])] = fields
    assert [headers[page_id]["WARC-Type"] for page_id in (1, 2, 3, 4)] == [
        "revisit",
        "response",
        "response",
        "response",
    ]
    assert (
        headers[1]["WARC-Refers-To"]
        == headers[2]["WARC-Record-ID"]
        != headers[1]["WARC-Record-ID"]
    )
    assert (
        headers[1]["WARC-Refers-To-Target-URI"] == "http://b/"
        and headers[1]["WARC-Date"] == "2024-05-06T00:00:00Z"
    )

    warc.deduplicate_archives(spark, str(tmp_path / "out"), str(tmp_path / "again"))
    rewritten_df = warc.resolve_revisits(
        warc.read_records(spark, str(tmp_path / "again"))
    )
    actual = sorted(
        collect_tuples(rewritten_df.select("page_id", "refers_to", "payload_bytes"))
    )
    assert actual == [(1, 2, 11), (2, None, 11), (3, 4, 4), (4, None, 4)]
    assert row_multiset(rewritten_df.select("captured_at")) == {
        ("2024-05-06T00:00:00Z",): 4
    }


def test_reads_third_party_archives_and_rejects_truncated_records(spark, tmp_path):
    response = make_raw_record(
        "response", b"HTTP/1.1 200 OK\r\n\r\n\xff\xfe", "Content-Type: application/http"
    )
    (tmp_path / "a.warc").write_bytes(
        make_raw_record("warcinfo", b"software: none") + response
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(make_raw_record("revisit", b"", "WARC-Payload-Digest: sha1:abc"))
    )
    records_df = warc.resolve_revisits(warc.read_records(spark, str(tmp_path)))
    assert row_multiset(
        records_df.select("payload_digest", "payload_bytes")
    ) == row_multiset([(digest(b"\xff\xfe"), 2), ("ABC", None)])

    # Deliberately truncate the record.
    (tmp_path / "c.warc").write_bytes(response[:-6])
    with pytest.raises(PythonException, match="c.warc: the last record is cut short"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_handles_empty_table(spark, tmp_path):
    pages(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_tuples(jobs.archived_pages(spark, str(tmp_path))) == []


def test_sample_output_matches_sql_definition(spark, sample_export):
    assert_matches_sql(
        jobs.archived_pages(spark, sample_export),
        connect(sample_export),
        get_definition_sql("archived_pages"),
    )
