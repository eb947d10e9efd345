"""Jobs that replay the bank's tables in `data_dir` through a streaming query and return its output table.

Tables and checkpoints are written to `output_dir`, or to a new scratch directory. Rerunning with the same
`output_dir` resumes an interrupted replay and leaves a completed one unchanged.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bankmart.bank import Bank
from bankmart.schemas import STG_LABELS, STG_TRANSACTIONS, Table
from bankmart.sources.store import TableStore, open_store
from bankmart.streaming import alerts, deliveries, monitors, sessions
from bankmart.streaming.replay import replay


def stream_transaction_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return staged transactions with valid delivered lines upserted. Invalid lines are quarantined individually."""
    bank = Bank(spark, data_dir)
    store = open_store(spark, output_dir)
    deliveries.seed_transactions(store, bank.before_deliveries(STG_TRANSACTIONS))
    _replay(bank, store, deliveries.upsert_transactions, deliveries.DELIVERED_LINES)
    return store.read(deliveries.LIVE_TRANSACTIONS).drop("line_id")


def stream_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the daily volume and value of delivered transactions, updated as corrections arrive."""
    bank = Bank(spark, data_dir)
    store = open_store(spark, output_dir)
    _replay(bank, store, deliveries.track_daily_totals, deliveries.DELIVERED_LINES)
    return store.read_or_empty(deliveries.DAILY_TOTALS).drop("amount_count")


def stream_fraud_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return an alert for each transaction with a suspicious label, regardless of which arrives first."""
    bank = Bank(spark, data_dir)
    store = open_store(spark, output_dir)
    dimensions = {"customers": bank.customers, "channels": bank.channels}
    _replay(
        bank,
        store,
        alerts.raise_fraud_alerts,
        STG_TRANSACTIONS,
        STG_LABELS,
        **dimensions,
    )
    return store.read_or_empty(alerts.FRAUD_ALERTS)


def stream_repeated_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return accounts with at least three failed transactions, along with each account's third failure."""
    bank = Bank(spark, data_dir)
    store = open_store(spark, output_dir)
    _replay(bank, store, monitors.report_repeated_failures, STG_TRANSACTIONS)
    return store.read_or_empty(monitors.REPEATED_FAILURES)


def stream_channel_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each channel's failure rate over 24-hour windows that slide every six hours."""
    bank = Bank(spark, data_dir)
    store = open_store(spark, output_dir)
    _replay(bank, store, monitors.watch_channel_health, STG_TRANSACTIONS)
    return store.read_or_empty(monitors.CHANNEL_HEALTH)


def stream_account_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each account's transaction sessions, split on inactivity gaps of more than 30 minutes."""
    bank = Bank(spark, data_dir)
    store = open_store(spark, output_dir)
    _replay(bank, store, sessions.track_sessions, STG_TRANSACTIONS)
    return store.read_or_empty(sessions.SESSIONS)


def _replay(
    bank: Bank,
    store: TableStore,
    query_fn: Callable[..., StreamingQuery],
    *tables: Table,
    **query_kwargs: DataFrame,
) -> None:
    start_query = partial(query_fn, store, **query_kwargs)
    replay(
        {table: bank.read(table) for table in tables},
        start_query,
        f"{store.root}/_replays/{query_fn.__name__}",
    )
