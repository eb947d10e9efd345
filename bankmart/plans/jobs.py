"""End-to-end jobs on the bank's tables in `data_dir`. Output goes to `output_dir` or a new scratch directory."""

from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bankmart import schemas
from bankmart.bank import REPORTING_DATE, Bank
from bankmart.operators.frames import union_all
from bankmart.operators.lookup import join_lookups
from bankmart.plans import dashboard
from bankmart.plans.warehouse_run import (
    compute_control_totals,
    create_tables,
    summarize_load,
    run_warehouse,
)
from bankmart.schemas import Table
from bankmart.session import run_concurrently
from bankmart.sources.csv_feeds import write_feed
from bankmart.sources.files import FileSystem
from bankmart.sources.scratch import scratch_path
from bankmart.sources.store import TableStore, open_store
from bankmart.warehouse.publish import current_publication, publication_totals, publish
from bankmart.warehouse.restore import restore_feeds

# The attribute from each dimension that is joined onto the refreshed fact rows.
DISPLAY_ATTRIBUTES = {
    schemas.DIM_BRANCHES: "branch_name",
    schemas.DIM_CHANNELS: "channel_name",
    schemas.DIM_DATE: "is_business_day",
    schemas.DIM_CUSTOMERS: "credit_score_segment",
    schemas.DIM_ACCOUNTS: "tenure_segment",
}


class _SimulatedFailure(Exception):
    """Raised to abort a run deliberately."""


def warehouse_first_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Load an empty warehouse from CSV exports of staging, and return loaded and quarantined counts per table."""
    bank = Bank(spark, data_dir)
    store = open_store(spark, output_dir)
    feed_dir = scratch_path(spark, "feeds")
    exports = (
        partial(write_feed, bank.read(table), f"{feed_dir}/{feed}.csv")
        for feed, table in schemas.FEEDS.items()
    )
    run_concurrently(spark, [*exports, partial(create_tables, store)])
    run_warehouse(spark, feed_dir, store.root, as_of)
    return summarize_load(store)


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Ingest all deliveries and return the fact table enriched with one attribute from each dimension."""
    store = open_store(spark, output_dir)
    run_warehouse(
        spark,
        restore_feeds(Bank(spark, data_dir), store, *schemas.FEEDS),
        store.root,
        as_of,
    )
    lookups = {
        table.key: store.read(table).select(table.key, name)
        for table, name in DISPLAY_ATTRIBUTES.items()
    }
    enriched_df = join_lookups(
        store.read(schemas.FACT), lookups, "left", row_id="transaction_id"
    )
    return enriched_df.select(
        "transaction_id",
        "date_id",
        "amount",
        "status",
        "is_fraud",
        "fraud_score",
        *DISPLAY_ATTRIBUTES.values(),
    )


def warehouse_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Simulate a mid-run failure, restart and rerun the load, and return each table's control totals."""
    store = open_store(spark, output_dir)
    run = partial(
        run_warehouse,
        spark,
        restore_feeds(Bank(spark, data_dir), store, *schemas.FEEDS),
        store.root,
        as_of,
    )

    def fail_after_customers(table: Table) -> None:
        if table is schemas.DIM_CUSTOMERS:
            raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        run(on_loaded=fail_after_customers)
    run()
    run()
    return compute_control_totals(store)


def warehouse_incremental_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Apply the deliveries to a loaded warehouse and return the inserted, updated, released and withdrawn rows."""
    store = open_store(spark, output_dir)
    feed_dir = _load_before_deliveries(Bank(spark, data_dir, as_of), store)
    return union_all(
        run_warehouse(
            spark, feed_dir, store.root, as_of, incremental=True
        ).changes.values()
    )


def warehouse_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Publish the star schema as plain Parquet before and after the deliveries, and return the final control totals."""
    store = open_store(spark)
    destination = output_dir or scratch_path(spark, "published")
    feed_dir = _load_before_deliveries(Bank(spark, data_dir, as_of), store)
    publish(spark, store.root, destination)
    run_warehouse(spark, feed_dir, store.root, as_of)
    publish(spark, store.root, destination)
    return publication_totals(spark, current_publication(spark, destination))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute and save all dashboard datasets, and return their row counts and totals."""
    datasets = dashboard.refresh_datasets(
        Bank(spark, data_dir), open_store(spark, output_dir)
    )
    return dashboard.compute_dataset_totals(datasets)


def _load_before_deliveries(bank: Bank, store: TableStore) -> str:
    """Load the warehouse from the bank's staging tables only, and return a feed directory with the deliveries."""
    feed_dir = restore_feeds(bank, store, *schemas.FEEDS)
    empty_feed_dir = scratch_path(bank.spark, "feeds")
    FileSystem(bank.spark, empty_feed_dir).make_folder(empty_feed_dir)
    run_warehouse(bank.spark, empty_feed_dir, store.root, bank.as_of, incremental=True)
    return feed_dir
