"""Test the optimizations that limit task memory, shuffle volume and file size as tables grow. All data is synthetic."""

from datetime import date
from decimal import Decimal
from functools import partial
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bankmart.operators import keyed, spreading
from bankmart.operators.frames import union_all
from bankmart.plans.warehouse_run import compute_control_totals, create_tables
from bankmart.reports.accounts import interest_accrual
from bankmart.schemas import (
    DIM_CHANNELS,
    FACT,
    PARENTS,
    STG_CHANNELS,
    STG_LABELS,
    STG_TRANSACTIONS,
    Table,
)
from bankmart.sources.files import FileSystem
from bankmart.sources.scratch import Scratch
from bankmart.sources.store import TableStore
from bankmart.sources.writing import OPEN_FILES_SETTING, unsorted_writes
from bankmart.streaming.replay import replay
from bankmart.streaming.sessions import SESSIONS, track_sessions
from bankmart.warehouse.load import LoadSettings, validate_rows
from bankmart.warehouse.progress import record_run
from bankmart.warehouse.publish import publication_totals, publish
from bankmart.warehouse.transforms import cast_transactions
from tests.support import row_multiset, make_df, posting, settings


def make_staged_postings(spark, row_count: int):
    """Build staged transactions, each with a distinct account."""
    default_columns = {
        name: F.lit(posting(0, balance_after=365).get(name))
        for name in STG_TRANSACTIONS.columns
    }
    id_columns = dict.fromkeys(["transaction_id", "account_id"], F.col("id"))
    return STG_TRANSACTIONS.conform(
        spark.range(row_count).withColumns(default_columns | id_columns)
    )


def test_interest_accrual_partitions_scale_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    accounts_df = spark.range(4_000).selectExpr(
        "id AS account_id",
        "'IDR' AS currency",
        "10.00 AS interest_rate",
        "date(NULL) AS close_date",
    )
    interest_df = interest_accrual(
        cast_transactions(make_staged_postings(spark, 4_000)),
        accounts_df,
        date(2024, 3, 31),
    )
    partition_sizes = row_multiset(interest_df.select(F.spark_partition_id()))
    assert partition_sizes.total() == 4_000 and max(partition_sizes.values()) < 200
    assert row_multiset(interest_df.select("accrual_days", "interest")) == {
        (31, Decimal("3.10")): 4_000
    }


def count_shuffled_rows(df, column: str) -> int:
    """Count the records written by shuffles containing `column` when the DataFrame was collected."""

    def count_in_subtree(node) -> int:
        is_matching_exchange = (
            node.nodeName() == "Exchange" and column in node.schema().fieldNames()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if is_matching_exchange
            else 0
        )
        return records_written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def codecs(directory) -> set[str]:
    footers = map(pq.read_metadata, directory.rglob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


@pytest.fixture
def changed_notes(spark, tmp_path):
    """Yield a store, its table and the expected rows after an upsert of scattered keys too large to broadcast."""
    store = TableStore(spark, tmp_path)
    notes_table = Table("notes", {"id": "bigint", "note": "string"})
    store.seed(
        notes_table,
        spark.range(-5_000, 5_000).selectExpr("nullif(id, 1) AS id", "'old' AS note"),
    )
    store.upsert(
        notes_table,
        spark.range(-5_000, 6_000, 20).withColumn("note", F.lit("new")),
        deletes=F.col("id") < 0,
    )
    unchanged_rows = [
        (None if key == 1 else key, "old") for key in range(-5_000, 5_000) if key % 20
    ]
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": 100,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        yield store, notes_table, unchanged_rows + [
            (key, "new") for key in range(0, 6_000, 20)
        ]


def test_read_after_upsert_shuffles_few_unchanged_rows(changed_notes):
    store, notes_table, expected = changed_notes
    df = store.read(notes_table)
    assert row_multiset(map(tuple, df.collect())) == row_multiset(expected)
    assert 0 < count_shuffled_rows(df, "note") < 1_000


def test_saturated_bloom_filter_drops_no_rows(changed_notes, monkeypatch):
    monkeypatch.setattr(keyed, "_FILTER_WORD_BITS", 4)
    store, notes_table, expected = changed_notes
    assert row_multiset(store.read(notes_table)) == row_multiset(expected)


def test_publication_uses_zstd_and_has_exact_totals(spark, tmp_path):
    store = TableStore(spark, tmp_path / "store")
    keys = [-(2**63), -65, -1, -1, 0, 63, 64, 2**63 - 1, None]
    store.seed(
        DIM_CHANNELS,
        make_df(spark, STG_CHANNELS, [{"channel_id": key} for key in keys]),
    )
    create_tables(store)
    record_run(store, LoadSettings(date(2024, 3, 31)))
    totals = row_multiset(
        publication_totals(
            spark, publish(spark, store.root, str(tmp_path / "published"))
        )
    )
    assert ("dim_channels", 9, 7, 59, 46, None) in totals and (
        "fact_transaction",
        0,
        0,
        0,
        0,
        None,
    ) in totals
    assert codecs(tmp_path / "published") == {"ZSTD"}


def test_scattered_key_lookup_shuffles_few_unmatched_rows(spark, changed_notes):
    store, notes_table, expected = changed_notes
    df = store.read_keys(
        notes_table, keyed.build_bloom_key_filter(spark.range(-5_000, 7_000, 25), "id")
    )
    assert row_multiset(map(tuple, df.collect())) == row_multiset(
        row for row in expected if row[0] is not None and row[0] % 25 == 0
    )
    assert 0 < count_shuffled_rows(df, "note") < 1_000


@pytest.mark.parametrize("repeats", [[], [posting(-1), posting(7)]])
def test_validation_by_missing_parents_matches_per_key_validation(
    spark, tmp_path, repeats
):
    edge_cases = [
        posting(-1, account_id=-(2**63), channel_id=63),
        posting(None, branch_id=2),
        posting(-2, customer_id=None),
    ]
    tables = {
        parent: spark.createDataFrame([(1,), (20240301,)], f"{parent.key} bigint")
        for parent in PARENTS[FACT]
    }
    tables[STG_TRANSACTIONS] = make_df(
        spark, STG_TRANSACTIONS, [*map(posting, range(500)), *edge_cases, *repeats]
    )
    tables[STG_LABELS] = make_df(spark, STG_LABELS, [])

    def get_rejection_reasons(scratch_name: str):
        validated_df = validate_rows(
            FACT, tables.get, Scratch(spark, str(tmp_path / scratch_name))
        )
        return row_multiset(
            validated_df.filter("verdict = 'faulty'").select(
                FACT.key, F.array_join("reasons", "; ")
            )
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        expected = get_rejection_reasons("key_by_key")
    assert get_rejection_reasons("by_parents") == expected
    if not repeats:
        assert expected == row_multiset(
            [
                (-1, "account_id: no_parent; channel_id: no_parent"),
                (None, f"{FACT.key}: null_key"),
            ]
        )
        assert (
            sum(
                pq.read_metadata(file).num_rows
                for file in tmp_path.glob("by_parents/*/*.parquet")
            )
            == 3
        )


def test_control_totals_are_exact_for_extreme_duplicate_and_null_keys(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    keys = [-(2**63), -65, -1, -1, 0, 63, 64, 2**63 - 1, 2**63 - 1, None]
    store.seed(
        STG_CHANNELS,
        make_df(spark, STG_CHANNELS, [{"channel_id": key} for key in keys]),
    )
    create_tables(store)
    assert {
        ("stg_channels", 10, 7, 2**63 + 58, None),
        ("dim_date", 0, 0, 0, None),
    } < set(row_multiset(compute_control_totals(store)))


def get_write_plan(spark, output_dir) -> str:
    """Return the physical plan of the most recent write under `output_dir`."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(i).physicalPlanDescription()
        for i in reversed(range(executions.size()))
    )
    return next(plan for plan in plans if f"Arguments: file:{output_dir}" in plan)


def test_draft_is_written_without_sorting(spark, tmp_path):
    df = spark.range(100).selectExpr("id", "id % 2 AS part")
    with TableStore(spark, tmp_path).draft(
        Table("numbers", {"id": "bigint"}), df, "part"
    ) as draft:
        assert "Sort" not in get_write_plan(spark, tmp_path)
        assert row_multiset(draft.rows) == row_multiset(df)
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None


def test_unsorted_writes_is_reentrant_and_respects_session_config(spark):
    with unsorted_writes(spark):
        with unsorted_writes(spark):
            pass
        assert int(spark.conf.get(OPEN_FILES_SETTING)) > 0
    with settings(spark, {OPEN_FILES_SETTING: 0}), unsorted_writes(spark):
        assert spark.conf.get(OPEN_FILES_SETTING) == "0"


def test_replay_splits_input_into_batches_without_sorting(spark, tmp_path):
    df = make_staged_postings(spark, 300)
    replay(
        {STG_TRANSACTIONS: df},
        lambda stream: SimpleNamespace(awaitTermination=lambda: None),
        str(tmp_path),
    )
    assert "Sort" not in get_write_plan(spark, tmp_path / "due")
    batch_dfs = [
        spark.read.parquet(str(batch_dir)) for batch_dir in tmp_path.glob("arrived/*/*")
    ]
    assert len(batch_dfs) == 3 and row_multiset(union_all(batch_dfs)) == row_multiset(
        df
    )


def test_sessionization_partitions_scale_with_batch_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    store = TableStore(spark, tmp_path)
    replay(
        {STG_TRANSACTIONS: make_staged_postings(spark, 4_000)},
        partial(track_sessions, store),
        f"{tmp_path}/in",
        2,
    )
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / SESSIONS.name).rglob("*.parquet")
        )
        < 200
    )
    assert row_multiset(
        store.read(SESSIONS).select("account_id", "tx_count")
    ) == row_multiset((key, 1) for key in range(4_000))


def test_stored_tables_are_smaller_than_default_parquet(spark, tmp_path):
    df = make_staged_postings(spark, 20_000).withColumn(
        "transaction_code", F.format_string("TRX%010d", "transaction_id")
    )
    TableStore(spark, tmp_path / "store").seed(STG_TRANSACTIONS, df.coalesce(1))
    df.coalesce(1).write.parquet(str(tmp_path / "plain"))
    get_size = FileSystem(spark, str(tmp_path)).size
    assert codecs(tmp_path / "store") == {"ZSTD"} and get_size(
        f"{tmp_path}/store"
    ) < 0.6 * get_size(f"{tmp_path}/plain")
