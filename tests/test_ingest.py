"""Tests for reading, rejecting and merging CSV deliveries. The corrupted files are synthetic test data."""

import csv
import gzip
import io
import itertools
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bankmart.bank import Bank
from bankmart.catalog import get_all_jobs
from bankmart.plans.warehouse_run import create_tables
from bankmart.schemas import FEEDS, STG_ACCOUNTS
from bankmart.sources.csv_feeds import (
    find_deliveries,
    parse_fields,
    read_feed,
    read_lines,
    read_records,
    write_feed,
)
from bankmart.sources.quoting import is_complete_record, split_fields
from bankmart.sources.scratch import temporary_scratch
from bankmart.sources.store import TableStore
from bankmart.warehouse import ingest
from bankmart.warehouse.ingest import delivery_log_table, ingest_feed
from tests.brute_force import staged_after_files
from tests.support import arrow_table, row_multiset, make_df, settings, collect_tuples


@pytest.fixture
def feed_dir(tmp_path):
    return tmp_path / "feeds [é] %20"


@pytest.fixture
def deliver(feed_dir):
    def write_file(name: str, content: str | bytes) -> None:
        path = feed_dir / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)

    return write_file


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, tmp_path / "warehouse")
    store.replace(
        STG_ACCOUNTS,
        make_df(
            spark,
            STG_ACCOUNTS,
            [{"account_id": 1, "status": "ACTIVE", "currency": "IDR"}],
        ),
    )
    return store


def staged(store, *columns):
    return sorted(
        collect_tuples(store.read(STG_ACCOUNTS).select("account_id", *columns))
    )


@pytest.mark.parametrize("feed", ["branches", "channels", "dim_date"])
@pytest.mark.parametrize("export", ["sample_export", "awkward_export"])
def test_lookup_feed_ingestion_matches_applying_files_sequentially(
    spark, request, export, feed
):
    export_dir = request.getfixturevalue(export)
    expected = arrow_table(FEEDS[feed], staged_after_files(export_dir, feed))
    assert row_multiset(
        get_all_jobs()[f"ingest_{feed}"](spark, export_dir)
    ) == row_multiset(expected)


def test_validation_errors_reject_only_the_affected_delivery(store, feed_dir, deliver):
    errors_by_content = {
        "status\nX\n": "the header lacks account_id",
        "account_id,Status\n2,X\n": "unknown columns: Status",
        "account_id,status,status\n2,X,Y\n": "the header repeats a name",
        '"account_id,status\n2,X\n': "the header is malformed",
        "": "there is no header",
        "account_id,status\n2,X\n3\n4,X,Y\n": "records that do not match the header: 2",
        "account_id,status\n2,X\nNA,Y\n": "lines without a key: 1",
        "account_id,status\n2,X\n+2,X\n": "keys on several lines: 1",
        'account_id,interest_rate\n2,1\n3,"12,5"\n': "lines with an invalid number: 1",
        'account_id,status\n2,"open\n3,X\n': "malformed quoting in 9.csv",
        'account_id,status\n2,"shut"early\n': "malformed quoting in 10.csv",
    }
    for index, content in enumerate(errors_by_content):
        deliver(f"accounts/{index}.csv", content)
    deliver("accounts/99.csv", "account_id,interest_rate\n5, 1.23455 \n")

    *rejected, last = ingest_feed(store, str(feed_dir), "accounts")

    assert [result.reasons for result in rejected] == [
        [reason] for reason in errors_by_content.values()
    ]
    assert [result.rows_read for result in rejected[4:9]] == [0, 3, 2, 2, 2]
    assert (last.accepted, last.rows_read) == (True, 1)
    assert staged(store, "interest_rate") == [(1, None), (5, Decimal("1.2346"))]
    assert (
        store.read(delivery_log_table("accounts")).count() == len(errors_by_content) + 1
    )


def test_missing_columns_are_preserved_and_explicit_nulls_overwrite(
    store, feed_dir, deliver
):
    deliver("accounts.csv", "account_id,product_name\n1,Saver\n2,Term\n")
    deliver("accounts/1.csv", "status,account_id\n,1\nCLOSED,3\n")
    deliver("accounts/2.csv", "account_id,product_name\n2,N/A\n")
    ingest_feed(store, str(feed_dir), "accounts")
    assert staged(store, "product_name", "status", "currency") == [
        (1, "Saver", None, "IDR"),
        (2, None, None, None),
        (3, None, "CLOSED", None),
    ]


def test_line_endings_bom_and_compression_do_not_change_values(
    store, feed_dir, deliver
):
    deliver(
        "accounts/1.csv", '\r\n\r\naccount_id,status\r\n2,"a\r\nb"\r\n\r\n3,c\r\n4,\r\n'
    )
    deliver("accounts/2.csv", "\ufeffaccount_id,status\n5,d\r\n\n6, é\\")
    deliver("accounts/3.csv.gz", gzip.compress(b"\naccount_id,status\n7,007\n"))
    assert all(
        result.accepted for result in ingest_feed(store, str(feed_dir), "accounts")
    )
    assert staged(store, "status")[1:] == [
        (2, "a\r\nb"),
        (3, "c"),
        (4, None),
        (5, "d"),
        (6, " é\\"),
        (7, "007"),
    ]


def test_files_in_a_directory_form_one_delivery(store, feed_dir, deliver):
    for name, second_file in {
        "a": "account_id\n3\n",
        "b": "account_id\n2\n",
        "c": "account_id,status\n4,X\n",
    }.items():
        deliver(f"accounts/{name}/one.csv", "account_id\n2\n")
        deliver(f"accounts/{name}/two.csv", second_file)
    results = ingest_feed(store, str(feed_dir), "accounts")
    reasons = [result.reasons for result in results]
    assert reasons == [
        [],
        ["keys on several lines: 1"],
        ["the files have different headers"],
    ]
    assert staged(store) == [(1,), (2,), (3,)]


def test_deliveries_are_sorted_in_natural_order(spark, feed_dir, deliver):
    names = [
        "accounts.csv",
        "accounts/no=-2",
        "accounts/no=-1",
        "accounts/week_9.csv",
        "accounts/week_10.csv",
    ]
    for name in (*names, "accounts/_incoming.csv"):
        deliver(name, "account_id\n")
    assert [
        delivery.name for delivery in find_deliveries(spark, str(feed_dir), "accounts")
    ] == names


def test_rerun_is_idempotent_and_late_delivery_preserves_newer_values(
    store, feed_dir, deliver, monkeypatch
):
    deliver("accounts/2.csv", "account_id,status\n1,NEWER\n")
    results = ingest_feed(store, str(feed_dir), "accounts")
    files = store.read(STG_ACCOUNTS).inputFiles()
    assert ingest_feed(store, str(feed_dir), "accounts") == results
    assert store.read(STG_ACCOUNTS).inputFiles() == files

    monkeypatch.setattr(ingest, "DELIVERIES_PER_WRITE", 1)
    deliver("accounts/1.csv", "account_id,status\n1,LATE\n2,LATE\n")
    ingest_feed(store, str(feed_dir), "accounts")
    assert staged(store, "status") == [(1, "NEWER"), (2, "LATE")]


def test_special_characters_round_trip_and_match_stdlib_csv_reader(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(' ,"\\\n\r#é\0', repeat=length)
    ]
    rows = [(text, text, text) for text in (*texts, 'a "long" one, ' * 5_000)]
    write_feed(
        spark.createDataFrame(rows, "a string, b string, c string"),
        str(tmp_path / "feed.csv"),
    )

    assert row_multiset(read_feed(spark, str(tmp_path / "feed.csv"))) == row_multiset(
        rows
    )
    records = []
    for part_file in (tmp_path / "feed.csv").glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            records += list(csv.reader(file, strict=True))[1:]
    assert row_multiset(map(tuple, records)) == row_multiset(rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_carriage_return_is_preserved(store, feed_dir, deliver, line_end):
    deliver(
        "accounts/1.csv",
        line_end.join(["account_id,status", '2,"x\r"', '3,"NA\r"', '4,"x"', ""]),
    )
    deliver(
        "accounts/2.csv", line_end.join(["account_id,interest_rate", '5,"100\r"', ""])
    )
    assert [
        result.accepted for result in ingest_feed(store, str(feed_dir), "accounts")
    ] == [True, False]
    assert staged(store, "status")[1:] == [(2, "x\r"), (3, "NA\r"), (4, "x")]


def test_single_multiline_csv_is_read_in_parallel(spark, spread_out, tmp_path):
    rng = random.Random(1)
    path = tmp_path / "large.csv"
    values = ["plain", "two\r\nlines", '","\n', "\n\n", "7,looks like a record\n" * 400]
    rows = [
        (str(key), *rng.choices(values, [200, 20, 20, 20, 1])) for key in range(3_000)
    ]
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([("key", "value"), *rows])

    with temporary_scratch(spark) as scratch:
        with settings(spark, {"spark.sql.files.maxPartitionBytes": 3_000}):
            lines_df = scratch.materialize(read_lines(spark, {0: str(path)}))
        assert len(lines_df.inputFiles()) > 10
        _, records_df = read_records(lines_df, scratch)
        assert row_multiset(
            parse_fields(records_df, ["key", "value"]).select("key", "value")
        ) == row_multiset(rows)


def test_parsing_matches_strict_csv_reader_across_input_splits(
    spark, feed_dir, deliver
):
    rng, expected = random.Random(4), {}
    for name in map(str, range(300)):
        content = "".join(
            rng.choices(
                ['"', '"', '""', ",", ",", "a", "\n", "\n", "\r\n"],
                k=rng.randint(1, 14),
            )
        )
        deliver(name, f"header\n{content}")
        try:
            expected[name] = list(
                filter(None, csv.reader(io.StringIO(content, newline=""), strict=True))
            )
        except csv.Error:
            expected[name] = None

    with temporary_scratch(spark) as scratch:
        with settings(
            spark,
            {
                "spark.sql.files.maxPartitionBytes": 6,
                "spark.sql.files.maxPartitionNum": 16,
            },
        ):
            lines_df = scratch.materialize(read_lines(spark, {0: str(feed_dir)}))
        _, records_df = read_records(lines_df, scratch)
        fields = F.when(is_complete_record(F.col("text")), split_fields(F.col("text")))
        actual = {name: [] for name in expected}
        for file, _, _, values in sorted(
            collect_tuples(records_df.select("file", "split", "row", fields))
        ):
            actual[file.rpartition("/")[2]].append(values)
    assert {
        name: None if None in values else values for name, values in actual.items()
    } == expected
    assert 100 < list(expected.values()).count(None) < 200


def test_deliveries_are_archived_once_and_audit_matches_applied_changes(
    spark, feed_dir, deliver, tmp_path
):
    store = TableStore(spark, tmp_path / "warehouse")
    create_tables(store)
    deliver(
        "customers.csv", "customer_id,segment,credit_score\n1,RETAIL,500\n2,VIP,600\n"
    )
    ingest_feed(store, str(feed_dir), "customers")
    deliver("customers/1.csv", "customer_id,segment\n1,VIP\n2,VIP\n3,RETAIL\n")
    deliver("customers/2.csv", "customer_id,segment\n1,RAGGED,x\n")
    deliver("customers/3.csv", "customer_id,credit_score\n1,NA\n")
    for reapply in (False, True):
        ingest_feed(store, str(feed_dir), "customers", reapply=reapply)

    assert Bank(spark, store.root).archive("customers").count() == 7
    assert sorted(
        collect_tuples(get_all_jobs()["delivery_audit"](spark, store.root).drop("feed"))
    ) == [
        (1, 2, True, 2, 0, 0),
        (2, 3, True, 1, 1, 1),
        (3, 1, False, 0, 0, 0),
        (4, 1, True, 0, 1, 0),
    ]
    history_df = get_all_jobs()["customer_history"](spark, store.root).filter(
        "customer_id = 1"
    )
    actual = sorted(
        collect_tuples(history_df.select("from_delivery", "segment", "credit_score"))
    )
    assert actual == [(1, "RETAIL", 500), (2, "VIP", 500), (4, "VIP", None)]


def test_write_feed_formats_booleans_dates_decimals_and_nulls(spark, tmp_path):
    row = (True, False, date(999, 1, 2), Decimal("1E+6"), None)
    df = spark.createDataFrame(
        [row], "a boolean, b boolean, c date, d decimal(15,2), e int"
    )
    write_feed(df.coalesce(1), str(tmp_path / "feed"))
    (part_file,) = (tmp_path / "feed").glob("*.csv")
    assert part_file.read_text() == "a,b,c,d,e\nTrue,False,0999-01-02,1000000.00,\n"


def test_read_feed_raises_on_field_count_mismatch(spark, feed_dir, deliver):
    deliver("ragged.csv", "a,b\n1,2,3\n")
    with pytest.raises(Exception, match="does not match its header"):
        read_feed(spark, str(feed_dir / "ragged.csv")).select("a").collect()
