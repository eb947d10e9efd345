"""Test that streaming queries produce the same tables regardless of batch boundaries and restarts."""

from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bankmart.catalog import get_area_jobs
from bankmart.definitions import get_definition_sql
from bankmart.schemas import STG_TRANSACTIONS
from bankmart.sources.store import TableStore
from bankmart.streaming import deliveries, jobs, sessions
from bankmart.streaming.replay import replay
from bankmart.streaming.runner import watch_folder
from tests.support import (
    arrow_table,
    assert_matches_sql,
    connect,
    posting,
    collect_tuples,
)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "store")


@pytest.fixture
def send(spark, store, tmp_path):
    """Return a function that writes one input batch, resumes the query and waits for it to finish."""
    input_dir = tmp_path / "inbox"
    file_counter = count()
    input_dir.mkdir()

    def send_batch(start_query, table, *rows):
        pq.write_table(
            arrow_table(table, rows), input_dir / f"{next(file_counter)}.parquet"
        )
        start_query(
            store, watch_folder(spark, str(input_dir), table)
        ).awaitTermination()

    return send_batch


def make_delivered_line(line_id, delivery_no, transaction_id, **overrides):
    delivery_metadata = {
        "line_id": line_id,
        "delivery_no": delivery_no,
        "received_at": datetime(2024, 3, 8),
    }
    return posting(transaction_id, **{"amount": "100", **overrides}) | delivery_metadata


@pytest.mark.parametrize("name", get_area_jobs("streaming"))
def test_output_is_exactly_once_with_failure_after_writing_each_table(
    spark, awkward_export, monkeypatch, name
):
    original_write = TableStore._write
    interrupted_tables = set()
    failures = []

    def write_then_fail(store, table, *args):
        original_write(store, table, *args)
        if spark.streams.active and table.name not in interrupted_tables:
            interrupted_tables.add(table.name)
            raise InterruptedError("stopped on purpose")

    def replay_with_restarts(inputs, start, root):
        def run_with_retries(*streams):
            interrupted_tables.clear()
            while True:
                try:
                    (query := start(*streams)).awaitTermination()
                    return query
                except StreamingQueryException as exc:
                    assert "stopped on purpose" in str(exc)
                    failures.append(exc)

        replay(inputs, run_with_retries, root, batches=2)

    monkeypatch.setattr(TableStore, "_write", write_then_fail)
    monkeypatch.setattr(jobs, "replay", replay_with_restarts)
    assert_matches_sql(
        getattr(jobs, name)(spark, awkward_export),
        connect(awkward_export),
        get_definition_sql(name),
    )
    assert len(failures) >= 2


def test_rerun_resumes_interrupted_job_and_is_noop_once_complete(
    spark, awkward_export, tmp_path
):
    original_upsert = TableStore.upsert

    def fail_on_second_batch(store, table, df, batch_id, **kwargs):
        if batch_id:
            raise InterruptedError("stopped on purpose")
        original_upsert(store, table, df, batch_id, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(TableStore, "upsert", fail_on_second_batch)
        jobs.stream_account_sessions(spark, awkward_export, str(tmp_path))
    for _ in range(2):
        result_df = jobs.stream_account_sessions(spark, awkward_export, str(tmp_path))
        assert_matches_sql(
            result_df,
            connect(awkward_export),
            get_definition_sql("stream_account_sessions"),
        )
        assert TableStore(spark, tmp_path).version(sessions.SESSIONS) == 3


def test_invalid_lines_are_quarantined_once_and_valid_lines_are_upserted(store, send):
    bad_lines = [
        make_delivered_line(1, 1, None),
        make_delivered_line(2, 1, 7, amount="tbd", balance_after="1e99"),
    ]
    send(
        deliveries.upsert_transactions,
        deliveries.DELIVERED_LINES,
        *bad_lines,
        *bad_lines,
        make_delivered_line(3, 1, 8),
    )
    send(deliveries.upsert_transactions, deliveries.DELIVERED_LINES, *bad_lines)

    assert collect_tuples(
        store.read(deliveries.LIVE_TRANSACTIONS).select("transaction_id")
    ) == [(8,)]
    assert sorted(
        collect_tuples(
            store.read(deliveries.QUARANTINED_LINES).select(
                "line_id", "amount", "reasons"
            )
        )
    ) == [
        (1, "100", ["transaction_id: null_key"]),
        (2, "tbd", ["amount,balance_after: invalid_number"]),
    ]


def test_daily_totals_apply_corrections_and_ignore_stale_lines(store, send):
    def send_and_get_totals(*lines):
        send(deliveries.track_daily_totals, deliveries.DELIVERED_LINES, *lines)
        return sorted(
            collect_tuples(store.read(deliveries.DAILY_TOTALS).drop("amount_count"))
        )

    day1, day2 = date(2024, 3, 1), date(2024, 3, 2)
    assert send_and_get_totals(
        make_delivered_line(1, 2, 7), make_delivered_line(2, 2, 8, amount="NA")
    ) == [(day1, 2, Decimal(100))]
    assert send_and_get_totals(
        make_delivered_line(3, 3, 7, transaction_date=str(day2))
    ) == [(day1, 1, None), (day2, 1, Decimal(100))]
    assert send_and_get_totals(
        make_delivered_line(4, 3, 8, status="FAILED"), make_delivered_line(5, 1, 7)
    ) == [(day2, 1, Decimal(100))]


def test_late_event_merges_two_sessions(store, send):
    def send_and_get_session_sizes(*postings):
        send(sessions.track_sessions, STG_TRANSACTIONS, *postings)
        return [
            size
            for (size,) in collect_tuples(
                store.read(sessions.SESSIONS)
                .orderBy("session_start")
                .select("tx_count")
            )
        ]

    assert send_and_get_session_sizes(
        posting(1, 0), posting(2, 3_600), posting(3, 5_401)
    ) == [1, 1, 1]
    assert send_and_get_session_sizes(posting(4, 1_800)) == [3, 1]
