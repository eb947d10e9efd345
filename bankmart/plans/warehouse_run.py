"""The warehouse pipeline: ingest seven CSV feeds into staging, then load five dimensions and the fact table.

Every table is updated atomically and every step is idempotent, so an interrupted run can be
recovered by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from enum import Enum
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart import schemas
from bankmart.functions.banking import total
from bankmart.functions.bitmaps import BLOCK_SIZE, bit_mask, block_index, bit_offset
from bankmart.operators.frames import union_all
from bankmart.schemas import Table
from bankmart.session import with_thread_context, run_concurrently
from bankmart.sources.files import FileSystem
from bankmart.sources.scratch import materialize, temporary_scratch
from bankmart.sources.store import TableStore
from bankmart.warehouse import progress
from bankmart.warehouse.ingest import Receipt, ingest_feed
from bankmart.warehouse.load import (
    ConstraintViolation,
    LoadSettings,
    load_checked,
    quarantine_table,
)

log = logging.getLogger(__name__)


class Outcome(Enum):
    LOADED = "loaded"
    REFUSED = "refused"
    SKIPPED = "skipped"


@dataclass(frozen=True)
class RunReport:
    """Receipts by feed name, outcomes by table name and, for incremental runs, each table's `get_row_changes`."""

    deliveries: dict[str, list[Receipt]]
    tables: dict[str, Outcome]
    changes: dict[str, DataFrame]

    @property
    def all_loaded(self) -> bool:
        return all(outcome is Outcome.LOADED for outcome in self.tables.values())


def run_warehouse(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str,
    as_of: date | None = None,
    *,
    strict: bool = False,
    reapply: bool = False,
    incremental: bool = False,
    iso_times: bool = False,
    on_loaded: Callable[[Table], None] | None = None,
) -> RunReport:
    """Merge the deliveries in `feed_dir` into staging and rebuild the star schema, computing ages at `as_of`.

    Rows that violate a constraint are quarantined. With `strict`, the table's load is rejected instead and
    its downstream tables are skipped. `reapply` also re-ingests deliveries processed by earlier runs.
    `iso_times` also accepts transaction timestamps in other ISO formats. `on_loaded` is called with each
    warehouse table as soon as it is written.

    An `incremental` run produces the same tables, but validates and writes only the rows that may be
    affected by changes since the last completed run.
    """
    if not FileSystem(spark, feed_dir).exists(feed_dir):
        raise FileNotFoundError(f"no feed folder {feed_dir}")
    settings = LoadSettings(as_of or date.today(), strict, iso_times)
    store = TableStore(spark, warehouse_dir)
    create_tables(store)
    report = RunReport(deliveries={}, tables={}, changes={})
    checkpoints = progress.last_run(store) if incremental else {}

    def load_incrementally(table: Table) -> None:
        with temporary_scratch(spark) as scratch:
            keys_df = scratch.materialize(
                progress.get_affected_keys(store, table, checkpoints, report.changes)
            )
            if not keys_df.isEmpty():
                load_checked(store, table, settings, keys_df)

    def load_table(table: Table) -> Outcome:
        if any(
            report.tables[parent.name] is not Outcome.LOADED
            for parent in schemas.PARENTS[table]
        ):
            return Outcome.SKIPPED
        try:
            if checkpoints and checkpoints[table.name].settings == settings.shaping(
                table
            ):
                load_incrementally(table)
            else:
                load_checked(store, table, settings)
        except ConstraintViolation as violation:
            log.error("%s", violation)
            return Outcome.REFUSED
        if checkpoints:
            report.changes[table.name] = materialize(
                progress.get_row_changes(store, table, checkpoints)
            )
        if on_loaded:
            on_loaded(table)
        return Outcome.LOADED

    def build_table(table: Table, parent_futures: list[Future]) -> None:
        feeds = [
            feed
            for feed, staging in schemas.FEEDS.items()
            if staging in schemas.SOURCES[table]
        ]
        ingest_tasks = (
            partial(ingest_feed, store, feed_dir, feed, reapply=reapply)
            for feed in feeds
        )
        report.deliveries.update(zip(feeds, run_concurrently(spark, ingest_tasks)))
        for parent_future in parent_futures:
            parent_future.result()
        report.tables[table.name] = load_table(table)
        log.info("%s %s", report.tables[table.name].value, table.name)

    # Ingest all feeds concurrently, and load each table as soon as its parent tables are written.
    futures = {}
    with ThreadPoolExecutor(max_workers=len(schemas.STAR_TABLES)) as pool:
        for table, parents in schemas.PARENTS.items():
            futures[table] = pool.submit(
                with_thread_context(spark, build_table),
                table,
                list(map(futures.get, parents)),
            )
    for future in futures.values():
        future.result()
    if report.all_loaded:
        progress.record_run(store, settings)
    return report


def create_tables(store: TableStore) -> None:
    """Create any of the thirteen tables that do not exist yet."""
    run_concurrently(
        store.spark, (partial(store.create, table) for table in schemas.ALL_TABLES)
    )


def summarize_load(store: TableStore) -> DataFrame:
    """Return the row count, quarantined row count and key sum for each stored table."""
    loaded_df = _read_keys_and_amounts(store).withColumn("is_quarantined", F.lit(False))
    quarantined_dfs = (
        store.read_or_empty(quarantine_table(table)).select(
            F.lit(table.name).alias("table_name"), F.lit(True).alias("is_quarantined")
        )
        for table in schemas.STAR_TABLES
    )
    return (
        union_all([loaded_df, *quarantined_dfs, _table_names(store.spark)])
        .groupBy("table_name")
        .agg(
            F.count_if(~F.col("is_quarantined")).alias("row_count"),
            F.count_if("is_quarantined").alias("quarantined_count"),
            _key_sum(F.col("key")),
        )
    )


def compute_control_totals(store: TableStore) -> DataFrame:
    """Compute per-table counts and sums for detecting missing or duplicate rows."""
    key = F.col("key")
    block_totals_df = (
        _read_keys_and_amounts(store)
        .groupBy("table_name", block_index(key).alias("block"))
        .agg(
            F.count("*").alias("copies"),
            F.bit_or(bit_mask(key)).alias("keys"),
            F.sum(bit_offset(key)).alias("places"),
            total("amount").alias("amount"),
        )
    )
    return (
        union_all([block_totals_df, _table_names(store.spark)])
        .groupBy("table_name")
        .agg(
            F.zeroifnull(F.sum("copies")).alias("row_count"),
            F.zeroifnull(F.sum(F.bit_count("keys"))).alias("distinct_keys"),
            _key_sum(
                (F.col("block") * BLOCK_SIZE).cast("decimal(19,0)") * F.col("copies")
                + F.col("places")
            ),
            total("amount").alias("amount_sum"),
        )
    )


def _read_keys_and_amounts(store: TableStore) -> DataFrame:
    return union_all(
        store.read(table).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("key"),
            *table.columns.keys() & {"amount"},
        )
        for table in schemas.ALL_TABLES
    )


def _table_names(spark: SparkSession) -> DataFrame:
    """Return one placeholder row per table so that empty tables are also reported."""
    return spark.tvf.explode(F.lit([table.name for table in schemas.ALL_TABLES])).toDF(
        "table_name"
    )


def _key_sum(key: Column) -> Column:
    return F.zeroifnull(F.sum(key.cast("decimal(38,0)"))).alias("key_sum")
