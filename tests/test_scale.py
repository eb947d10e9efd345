"""Tests for behaviour on a cluster: skew handling, deterministic recomputation and scan pruning."""

import json
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bankmart.bank import Bank
from bankmart.catalog import get_all_jobs
from bankmart.plans.dashboard import dataset_statements, register_views
from bankmart.reports import core, jobs
from bankmart.schemas import FACT, STG_CUSTOMERS, STG_LABELS, STG_TRANSACTIONS
from bankmart.warehouse.jobs import load_fact_transaction
from tests.scale_probe import TASKS
from tests.support import INPUT_TABLES, arrow_table, connect, posting

ROW_LEVEL_JOBS = (
    "top_customers",
    "product_performance",
    "customer_360",
    "account_monthly_statement",
    "product_daily_balances",
    "foreign_key_orphans",
    "transaction_account_conflicts",
    "balance_continuity_breaks",
    "duplicate_postings",
    "high_value_transactions",
    "velocity_alerts",
    "unusual_amounts",
    "failure_streaks",
    "transfer_matching",
    "stream_account_sessions",
    "transaction_anomaly_scores",
    "interest_accrual",
    "ingest_transactions",
    "checked_fact_load",
)
HOT_KEY_ROWS = 15_000


def run_scale_probe(data_dir: Path, tables: dict, *job_names: str) -> dict[str, dict]:
    for name, table in tables.items():
        pq.write_to_dataset(
            table,
            data_dir / f"{name}.parquet",
            max_rows_per_file=4_000,
            row_group_size=4_000,
        )
    command = [
        sys.executable,
        "-m",
        "tests.scale_probe",
        data_dir,
        data_dir,
        *job_names,
    ]
    process = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        stdout=subprocess.PIPE,
        check=True,
        timeout=900,
    )
    return json.loads(process.stdout.splitlines()[-1])


@pytest.fixture(scope="module")
def figures(sample_export, tmp_path_factory) -> dict[str, dict]:
    """Return per-job metrics for skewed input in which a third of all transactions duplicate one posting."""
    connection = connect(sample_export)
    tables = {
        table.name: connection.table(table.name).to_arrow_table()
        for table in INPUT_TABLES
    }
    tables["stg_transactions"] = connection.sql(
        f"""FROM (FROM stg_transactions UNION ALL
                  SELECT -range, NULL, 1, 1, 1, 1, '2025-05-05', '2025-05-05 10:00:00', 'TRANSFER_IN',
                    90_000_000, 0, 0, 'SUCCESS', NULL FROM range({HOT_KEY_ROWS}))
            ORDER BY hash(transaction_id)"""
    ).to_arrow_table()
    assert tables["stg_transactions"].num_rows == 3 * HOT_KEY_ROWS
    return run_scale_probe(
        tmp_path_factory.mktemp("hot"),
        tables,
        *ROW_LEVEL_JOBS,
        "merge_of_oldest_and_newest",
    )


@pytest.mark.parametrize("name", ROW_LEVEL_JOBS)
def test_hot_key_is_distributed_across_tasks(figures, name):
    avg_rows_per_task = 3 * HOT_KEY_ROWS / TASKS
    assert 0 < figures[name]["busiest_task"] < 2.5 * avg_rows_per_task


def test_checked_fact_load_scans_staging_twice(figures):
    assert figures["checked_fact_load"]["staging_scans"] == 2


def test_merge_of_oldest_and_newest_keys_skips_most_stored_rows(figures):
    stored_rows = 2 * 3 * HOT_KEY_ROWS
    assert 0 < figures["merge_of_oldest_and_newest"]["rows_read"] < 0.2 * stored_rows
    assert figures["merge_of_oldest_and_newest"]["rows_shuffled"] < 100


def test_graph_jobs_distribute_hub_node_across_tasks(tmp_path):
    """Check that high-degree nodes do not overload a single task.

    Two thirds of the transfers are within account pairs and a third go to one account.
    A third of the customers share one phone number.
    """
    transfers = [
        (key + 1, 0 if key % 3 == 0 else key - key % 3 + 1)
        for key in range(3 * HOT_KEY_ROWS)
    ]
    postings = [
        posting(
            key if direction == "OUT" else ~key,
            key,
            account_id=account_id,
            transaction_type=f"TRANSFER_{direction}",
        )
        for key, account_ids in enumerate(transfers)
        for direction, account_id in zip(("OUT", "IN"), account_ids)
    ]
    customers = [
        {"customer_id": key, "phone": str(key % 3 and key // 3)}
        for key in range(3 * HOT_KEY_ROWS)
    ]
    labels = [{"transaction_id": 1, "is_fraud": "true"}]
    rows_by_table = {
        STG_TRANSACTIONS: postings,
        STG_CUSTOMERS: customers,
        STG_LABELS: labels,
    }
    tables = {
        table.name: arrow_table(table, rows) for table, rows in rows_by_table.items()
    }
    for name, metrics in run_scale_probe(
        tmp_path, tables, "transfer_communities", "fraud_contact_distance"
    ).items():
        assert 0 < metrics["busiest_task"] < HOT_KEY_ROWS, name


@pytest.mark.parametrize("name", ["balance_continuity_breaks", "failure_streaks"])
def test_range_partitioned_jobs_are_deterministic_after_partial_shuffle_loss(
    spark, spread_out, sample_export, name
):
    context = spark.sparkContext._jsc.sc()
    first_shuffle_id = context.newShuffleId()
    result_df = get_all_jobs()[name](spark, sample_export)
    expected = sorted(result_df.collect())

    # Simulate executor loss by unregistering map outputs. The next collect recomputes only the lost partitions.
    tracker = context.env().mapOutputTracker()
    shuffle_server_id = context.env().blockManager().shuffleServerId()
    shuffle_ids = list(
        filter(tracker.containsShuffle, range(first_shuffle_id, context.newShuffleId()))
    )
    for shuffle_id in shuffle_ids:
        tracker.unregisterMapOutput(
            shuffle_id,
            tracker.getNumAvailableOutputs(shuffle_id) // 2,
            shuffle_server_id,
        )

    assert len(shuffle_ids) == 3
    assert sorted(result_df.collect()) == expected


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_prunes_columns_and_does_not_scan_labels(spark, sample_export):
    plan = physical_plan(jobs.branch_performance(spark, sample_export))
    assert "struct<branch_id:bigint,amount:decimal(15,2),status:string>" in plan
    assert plan.count("FileScan") == 2


def test_status_filter_is_pushed_down_to_fact_table_scan(
    spark, awkward_export, tmp_path
):
    load_fact_transaction(spark, awkward_export, str(tmp_path))
    bank = Bank(spark, str(tmp_path))
    assert bank.holds(FACT)
    assert "EqualTo(status,FAILED)" in physical_plan(
        core.repeated_failures(bank.transactions)
    )


def test_watchlist_dataset_applies_window_group_limit_before_shuffle(
    spark, sample_export
):
    register_views(Bank(spark, sample_export))
    assert "row_number(), 20, Partial" in physical_plan(
        spark.sql(dataset_statements()["fraud_watchlist"])
    )


def test_most_active_customers_applies_window_group_limit_before_shuffle(
    spark, sample_export
):
    assert "row_number(), 20, Partial" in physical_plan(
        jobs.most_active_customers(spark, sample_export)
    )
