"""Test end-to-end warehouse runs and single-table load strategies."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from bankmart import schemas
from bankmart.bank import REPORTING_DATE, Bank
from bankmart.definitions import get_definition_sql
from bankmart.plans import jobs as plan_jobs
from bankmart.plans.warehouse_run import Outcome, compute_control_totals, run_warehouse
from bankmart.reports.jobs import credit_salary_matrix
from bankmart.schemas import DIM_ACCOUNTS, DIM_BRANCHES, DIM_CUSTOMERS, FACT, Table
from bankmart.sources.csv_feeds import read_feed
from bankmart.sources.store import TableStore
from bankmart.warehouse import jobs
from bankmart.warehouse.calendar import build_calendar
from bankmart.warehouse.load import (
    AppendOutcome,
    LoadSettings,
    append_batch,
    conversion_error_table,
    load_checked,
    quarantine_table,
)
from bankmart.warehouse.restore import restore_feeds
from tests.brute_force import (
    connect_after_deliveries,
    connect_after_csv_round_trip,
    with_star_schema,
)
from tests.support import (
    assert_matches_sql,
    row_multiset,
    connect,
    make_df,
    collect_tuples,
    write_export,
)

CONTROL_TOTALS = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, count(*) AS row_count, count(DISTINCT {table.key}) AS distinct_keys,
          sum({table.key})::DECIMAL(38, 0) AS key_sum,
          {"sum(amount)" if "amount" in table.columns else "NULL"}::DECIMAL(25, 2) AS amount_sum
        FROM {table.name}"""
    for table in schemas.ALL_TABLES
)


def assert_tables_match(store, expected_db):
    for table in schemas.ALL_TABLES:
        assert_matches_sql(store.read(table), expected_db, f"FROM {table.name}")


def test_initial_load_stores_or_quarantines_every_row(spark, awkward_export, tmp_path):
    summary_df = plan_jobs.warehouse_first_load(spark, awkward_export, str(tmp_path))
    summary = {name: metrics for name, *metrics in collect_tuples(summary_df)}

    expected_db = with_star_schema(connect_after_csv_round_trip(awkward_export))
    assert_tables_match(TableStore(spark, tmp_path), expected_db)
    for table in schemas.ALL_TABLES:
        [(row_count, key_sum)] = expected_db.sql(
            f"SELECT count(*), sum({table.key}) FROM {table.name}"
        ).fetchall()
        staged_count = summary[schemas.STAGING_BY_TABLE.get(table, table).name][0]
        assert summary[table.name] == [row_count, staged_count - row_count, key_sum]


def test_refresh_matches_sequentially_applied_deliveries(spark, sample_export):
    assert_matches_sql(
        plan_jobs.warehouse_refresh(spark, sample_export),
        with_star_schema(connect_after_deliveries(sample_export)),
        """
        SELECT transaction_id, date_id, amount, f.status, is_fraud, fraud_score,
          branch_name, channel_name, is_business_day, credit_score_segment, tenure_segment
        FROM fact_transaction f LEFT JOIN dim_branches USING (branch_id) LEFT JOIN dim_channels USING (channel_id)
        LEFT JOIN dim_date USING (date_id) LEFT JOIN dim_customers USING (customer_id)
        LEFT JOIN dim_accounts USING (account_id)
        """,
    )


def test_interrupted_run_is_restartable_and_idempotent(spark, awkward_export, tmp_path):
    store = TableStore(spark, tmp_path)
    feed_dir = restore_feeds(Bank(spark, awkward_export), store, *schemas.FEEDS)

    def fail_after_customers(table):
        if table is DIM_CUSTOMERS:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        run_warehouse(
            spark, feed_dir, store.root, REPORTING_DATE, on_loaded=fail_after_customers
        )
    assert (
        not store.read(DIM_CUSTOMERS).isEmpty() and store.read(DIM_ACCOUNTS).isEmpty()
    )

    expected_db = with_star_schema(connect_after_deliveries(awkward_export))
    for reapply in (False, True):
        assert run_warehouse(
            spark, feed_dir, store.root, REPORTING_DATE, reapply=reapply
        ).all_loaded
        assert_tables_match(store, expected_db)
    assert_matches_sql(compute_control_totals(store), expected_db, CONTROL_TOTALS)


def test_warehouse_restart_matches_uninterrupted_run(spark, data_root):
    export_dir = str(data_root / "sf0.001")
    expected_db = with_star_schema(connect_after_deliveries(export_dir))
    assert_matches_sql(
        plan_jobs.warehouse_restart(spark, export_dir), expected_db, CONTROL_TOTALS
    )


def test_strict_mode_rejects_table_and_quarantine_cascades_until_corrected(
    spark, tmp_path
):
    feed_dir = tmp_path / "feeds"
    store = TableStore(spark, tmp_path / "warehouse")
    (feed_dir / "customers").mkdir(parents=True)
    (feed_dir / "customers.csv").write_text(
        "customer_id,gender,branch_id\n1,MF,9\n2,F,\n"
    )
    (feed_dir / "accounts.csv").write_text("account_id,customer_id\n10,1\n20,2\n")
    (feed_dir / "transactions.csv").write_text(
        "transaction_id,account_id\n100,10\n200,20\n"
    )

    def read_keys(table):
        return sorted(
            key for (key,) in collect_tuples(store.read(table).select(table.key))
        )

    def read_quarantine(table):
        return collect_tuples(
            store.read(quarantine_table(table)).select(table.key, "reasons")
        )

    report = run_warehouse(spark, str(feed_dir), store.root, strict=True)
    outcomes = [report.tables[table.name] for table in schemas.STAR_TABLES]
    assert outcomes == [Outcome.LOADED] * 3 + [Outcome.REFUSED] + [Outcome.SKIPPED] * 2
    assert read_keys(DIM_CUSTOMERS) == read_keys(FACT) == []

    loaded = []
    run_warehouse(spark, str(feed_dir), store.root, on_loaded=loaded.append)
    assert all(
        loaded.index(parent) < loaded.index(table)
        for table in loaded
        for parent in schemas.PARENTS[table]
    )
    assert read_quarantine(DIM_CUSTOMERS) == [
        (1, ["branch_id: no_parent", "gender: too_long"])
    ]
    assert read_quarantine(DIM_ACCOUNTS) == [(10, ["customer_id: no_parent"])]
    assert (read_keys(FACT), read_quarantine(FACT)) == (
        [200],
        [(100, ["account_id: no_parent"])],
    )
    assert collect_tuples(
        credit_salary_matrix(spark, store.root).select("customer_count")
    ) == [(1,)]

    (feed_dir / "customers" / "fix.csv").write_text(
        "customer_id,gender,branch_id\n1,M,\n"
    )
    assert run_warehouse(spark, str(feed_dir), store.root, strict=True).all_loaded
    assert (read_keys(FACT), read_quarantine(FACT)) == ([100, 200], [])


def test_run_with_missing_feed_dir_fails_before_writing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_warehouse(spark, str(tmp_path / "misspelt"), str(tmp_path / "warehouse"))
    assert not (tmp_path / "warehouse").exists()


def test_null_and_duplicate_staging_keys_are_quarantined(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    branches = [{"branch_id": key} for key in (1, 2, 2, None)]
    store.replace(schemas.STG_BRANCHES, make_df(spark, schemas.STG_BRANCHES, branches))
    load_checked(store, DIM_BRANCHES, LoadSettings(REPORTING_DATE))
    assert collect_tuples(store.read(DIM_BRANCHES).select("branch_id")) == [(1,)]
    reasons_df = store.read(quarantine_table(DIM_BRANCHES)).select(
        "branch_id", F.explode("reasons")
    )
    assert row_multiset(reasons_df) == {
        (2, "branch_id: repeated_key"): 2,
        (None, "branch_id: null_key"): 1,
    }


def test_unchecked_load_overwrites_table_and_records_conversion_errors(
    spark, awkward_export, tmp_path
):
    first_load_rows = row_multiset(
        jobs.load_dim_accounts(spark, awkward_export, str(tmp_path))
    )
    assert (
        row_multiset(jobs.load_dim_accounts(spark, awkward_export, str(tmp_path)))
        == first_load_rows
    )
    assert_matches_sql(
        TableStore(spark, tmp_path)
        .read(conversion_error_table(DIM_ACCOUNTS))
        .drop("raw_value"),
        connect(awkward_export),
        f"""SELECT * EXCLUDE (table_name) FROM ({get_definition_sql("domain_violations")})
            WHERE table_name = 'stg_accounts' AND rule <> 'too_long'""",
    )


def test_append_rejects_entire_batch_with_existing_duplicate_or_null_key(
    spark, tmp_path
):
    store = TableStore(spark, tmp_path)
    table = Table("ids", {"id": "bigint"})
    expected_outcomes = {
        (1, 2): AppendOutcome(2, 0, 0),
        (2, 3): AppendOutcome(2, 1, 0),
        (3, 3, 4): AppendOutcome(3, 0, 1),
        (None, 5): AppendOutcome(2, 0, 1),
        (): AppendOutcome(0, 0, 0),
        (6,): AppendOutcome(1, 0, 0),
    }
    for keys, outcome in expected_outcomes.items():
        assert (
            append_batch(
                store, table, spark.createDataFrame([(key,) for key in keys], table.ddl)
            )
            == outcome
        )
    assert sorted(collect_tuples(store.read(table))) == [(1,), (2,), (6,)]


@pytest.mark.parametrize("export", ["sample_export", "awkward_export"])
def test_incremental_merge_matches_full_rebuild_and_is_idempotent(
    spark, request, export, tmp_path
):
    export_dir = request.getfixturevalue(export)
    fact_sql = get_definition_sql("load_fact_transaction")
    expected_db = connect_after_deliveries(export_dir)
    expected_db.register("old_fact", connect(export_dir).sql(fact_sql).to_arrow_table())

    assert_matches_sql(
        jobs.fact_incremental_merge(spark, export_dir, str(tmp_path)),
        expected_db,
        f"""SELECT *, if(transaction_id IN (SELECT transaction_id FROM old_fact), 'update', 'insert') AS change_type
            FROM (({fact_sql}) EXCEPT FROM old_fact)""",
    )
    assert jobs.fact_incremental_merge(spark, export_dir, str(tmp_path)).isEmpty()
    assert_matches_sql(TableStore(spark, tmp_path).read(FACT), expected_db, fact_sql)


def test_transaction_uses_segment_as_of_first_delivery_with_late_arriving_customer(
    spark, tmp_path
):
    def make_line(line_id, delivery_no, **values):
        return {
            "line_id": line_id,
            "delivery_no": delivery_no,
            "customer_id": 1,
            **values,
        }

    export_dir = write_export(
        tmp_path,
        feed_customers=[
            make_line(1, 2, segment="RETAIL"),
            make_line(2, 4, segment="VIP"),
        ],
        feed_transactions=[
            make_line(1, 1, transaction_id=10, status="SUCCESS", amount="1"),
            make_line(2, 3, transaction_id=20, status="PENDING", amount="9"),
            make_line(3, 4, transaction_id=20, status="SUCCESS", amount="2"),
            make_line(4, 4, transaction_id=30, status="SUCCESS", amount="3"),
        ],
    )
    expected = [(None, "VIP", 1, 1), ("RETAIL", "VIP", 1, 2), ("VIP", "VIP", 1, 3)]
    assert row_multiset(
        jobs.segment_totals_as_delivered(spark, export_dir)
    ) == row_multiset(expected)


def test_calendar_uses_iso_weeks_with_calendar_years(spark):
    calendar_df = build_calendar(
        spark,
        date(2024, 12, 29),
        date(2025, 1, 1),
        holidays=[(1, 1), date(2024, 12, 30)],
    )
    assert sorted(collect_tuples(calendar_df)) == [
        (
            20241229,
            date(2024, 12, 29),
            2024,
            4,
            12,
            "Desember",
            52,
            29,
            7,
            "Minggu",
            True,
            False,
        ),
        (
            20241230,
            date(2024, 12, 30),
            2024,
            4,
            12,
            "Desember",
            1,
            30,
            1,
            "Senin",
            False,
            True,
        ),
        (
            20241231,
            date(2024, 12, 31),
            2024,
            4,
            12,
            "Desember",
            1,
            31,
            2,
            "Selasa",
            False,
            False,
        ),
        (
            20250101,
            date(2025, 1, 1),
            2025,
            1,
            1,
            "Januari",
            1,
            1,
            3,
            "Rabu",
            False,
            True,
        ),
    ]


def test_backfilled_dates_are_written_as_calendar_feed(spark, awkward_export, tmp_path):
    backfill_df = jobs.calendar_backfill(spark, awkward_export, str(tmp_path))
    feed_df = read_feed(spark, str(tmp_path / "dim_date.csv"))
    assert feed_df.columns == list(schemas.STG_DATES.columns)
    assert row_multiset(feed_df) == row_multiset(
        tuple(map(str, row)) for row in collect_tuples(backfill_df)
    )
