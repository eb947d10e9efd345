"""Failure metrics by channel and by account, maintained from the stream of staged transactions."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bankmart.functions.banking import failed, has_account_and_time
from bankmart.operators.frames import union_all
from bankmart.schemas import Table
from bankmart.sources.scratch import Scratch
from bankmart.sources.store import TableStore
from bankmart.streaming.runner import start_stream
from bankmart.warehouse.transforms import cast_transactions

HEALTH_WINDOW = "24 hours"
HEALTH_STEP = "6 hours"
FAILURES_TO_REPORT = 3

CHANNEL_HEALTH = Table(
    "live_channel_health",
    {
        "channel_id": "bigint",
        "window_start": "timestamp_ntz",
        "tx_count": "bigint",
        "failed_count": "bigint",
        "failure_rate": "double",
    },
    key_width=2,
)
FAILURE_COUNTS = Table(
    "live_failure_tallies",
    {
        "account_id": "bigint",
        "failed_count": "bigint",
        "earliest": "array<struct<transaction_at: timestamp_ntz, transaction_id: bigint>>",
        "last_failed_at": "timestamp_ntz",
    },
)
REPEATED_FAILURES = Table(
    "live_repeated_failures",
    {
        "account_id": "bigint",
        "failed_count": "bigint",
        "third_transaction_id": "bigint",
        "third_failed_at": "timestamp_ntz",
        "last_failed_at": "timestamp_ntz",
    },
)


def watch_channel_health(
    store: TableStore, transactions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `CHANNEL_HEALTH`, each channel's failure rate over sliding windows of local event time."""
    window_metrics = (
        cast_transactions(transactions)
        .dropna(subset=["channel_id", "transaction_at"])
        .groupBy("channel_id", F.window("transaction_at", HEALTH_WINDOW, HEALTH_STEP))
        .agg(F.count("*").alias("tx_count"), F.count_if(failed()).alias("failed_count"))
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "failure_rate": F.col("failed_count") / F.col("tx_count"),
            }
        )
    )

    def upsert_windows(updates: DataFrame, *_: object) -> None:
        # Spark commits state only if the batch is consumed, so replayed batches are upserted again (idempotently).
        store.upsert(CHANNEL_HEALTH, updates)

    return start_stream(
        window_metrics,
        store,
        CHANNEL_HEALTH,
        upsert_windows,
        every,
        output_mode="update",
    )


def report_repeated_failures(
    store: TableStore, transactions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `REPEATED_FAILURES`, the accounts with at least three failed transactions.

    Late data can change which failure was the third, so `FAILURE_COUNTS` stores each account's three
    earliest failures along with its count. State per account is bounded regardless of the number of failures.
    """
    failures = (
        cast_transactions(transactions)
        .filter(failed() & has_account_and_time())
        .select(
            "account_id", F.struct("transaction_at", "transaction_id").alias("failure")
        )
    )
    return start_stream(
        failures,
        store,
        REPEATED_FAILURES,
        partial(_update_failure_counts, store),
        every,
    )


def _update_failure_counts(
    store: TableStore, batch: DataFrame, batch_id: int, scratch: Scratch
) -> None:
    failures = scratch.materialize(batch)
    new_counts = failures.groupBy("account_id").agg(
        F.count("*").alias("failed_count"),
        F.max("failure.transaction_at").alias("last_failed_at"),
    )
    stored_state = store.read_or_empty(FAILURE_COUNTS).join(
        new_counts, "account_id", "left_semi"
    )
    counts = (
        union_all([new_counts, stored_state])
        .groupBy("account_id")
        .agg(
            F.sum("failed_count").alias("failed_count"),
            F.max("last_failed_at").alias("last_failed_at"),
        )
    )
    # Spark applies the rank limit in each task before the shuffle, which avoids skew from hot accounts.
    earliest_failures = (
        union_all(
            [
                failures,
                stored_state.select(
                    "account_id", F.explode("earliest").alias("failure")
                ),
            ]
        )
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("account_id").orderBy("failure")),
        )
        .filter(F.col("place") <= FAILURES_TO_REPORT)
        .groupBy("account_id")
        .agg(F.array_sort(F.collect_list("failure")).alias("earliest"))
    )
    updated_state = scratch.materialize(counts.join(earliest_failures, "account_id"))

    third_failure = F.col("earliest")[FAILURES_TO_REPORT - 1]
    flagged_accounts = updated_state.filter(
        F.col("failed_count") >= FAILURES_TO_REPORT
    ).withColumns(
        {
            "third_transaction_id": third_failure["transaction_id"],
            "third_failed_at": third_failure["transaction_at"],
        }
    )
    # Write state last so that a retry after a partial failure recomputes the batch from the previous state.
    store.upsert(REPEATED_FAILURES, flagged_accounts, batch_id)
    store.upsert(FAILURE_COUNTS, updated_state, batch_id)
