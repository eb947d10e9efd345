"""Sessionize the stream of staged transactions by account.

Spark's `session_window` needs a watermark, which would drop late rows, and sorts all rows of an account
in one task. This module instead merges sessions as intervals in a stored table.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bankmart.functions.banking import failed, has_account_and_time, total
from bankmart.functions.dates import wall_clock_seconds
from bankmart.operators.keyed import find_covering_ranges
from bankmart.operators.spreading import repartition_by_row_count
from bankmart.schemas import MONEY_TOTAL, Table
from bankmart.sources.scratch import Scratch
from bankmart.sources.store import TableStore
from bankmart.streaming.runner import start_stream
from bankmart.warehouse.transforms import cast_transactions

SESSION_GAP_SECONDS = 1_800

SESSIONS = Table(
    "live_account_sessions",
    {
        "account_id": "bigint",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "tx_count": "bigint",
        "failed_count": "bigint",
        "tx_value": MONEY_TOTAL,
    },
    key_width=2,
)


def track_sessions(
    store: TableStore, transactions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `SESSIONS`. A session ends when its account is inactive for more than `SESSION_GAP_SECONDS`."""
    posting_intervals = (
        cast_transactions(transactions)
        .filter(has_account_and_time())
        .select(
            "account_id",
            F.col("transaction_at").alias("session_start"),
            F.col("transaction_at").alias("session_end"),
            F.lit(1).alias("tx_count"),
            F.when(failed(), 1).otherwise(0).alias("failed_count"),
            F.col("amount").alias("tx_value"),
            F.lit(True).alias("is_new"),
        )
    )
    return start_stream(
        posting_intervals, store, SESSIONS, partial(_merge_batch, store), every
    )


def _merge_batch(
    store: TableStore, postings: DataFrame, batch_id: int, scratch: Scratch
) -> None:
    # An account's postings in the same 30-minute bucket always share a session. Pre-aggregating them
    # before the shuffle limits even the busiest account to 48 intervals per day.
    time_bucket = F.floor(
        wall_clock_seconds(F.col("session_start")) / SESSION_GAP_SECONDS
    ).alias("half_hour")
    incoming = scratch.materialize(
        _merge_intervals(postings, time_bucket).drop("half_hour")
    )
    stored = scratch.materialize(
        _filter_candidate_sessions(store.read_or_empty(SESSIONS), incoming)
    )
    candidates = incoming.unionByName(stored.withColumn("is_new", F.lit(False)))

    start = F.col("session_start")
    account_window = Window.partitionBy("account_id").orderBy(start, "is_new")
    max_prior_end = F.max("session_end").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    obsolete_start = F.when(F.col("continues") & ~F.col("is_new"), start)
    intervals = (
        repartition_by_row_count(candidates, "account_id", candidates.count())
        .withColumn(
            "continues",
            wall_clock_seconds(start) - wall_clock_seconds(max_prior_end)
            <= SESSION_GAP_SECONDS,
        )
        .withColumn("part", F.count_if(~F.col("continues")).over(account_window))
        # A stored session that merges into an earlier one emits two rows: one to aggregate, one to delete its old key.
        .withColumn(
            "obsolete_start",
            F.explode(F.array_distinct(F.array(F.lit(None), obsolete_start))),
        )
    )
    is_obsolete = F.col("obsolete_start").isNotNull()
    changes = _merge_intervals(intervals, "part", "obsolete_start").filter(
        F.col("is_new") | is_obsolete
    )
    store.upsert(SESSIONS, changes, batch_id, deletes=is_obsolete)


def _filter_candidate_sessions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return stored sessions that could merge with incoming intervals, pruning by time before any shuffle."""
    to_ts_sql = "TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '{}' SECOND".format
    # An incoming interval spans at most 30 minutes, so its start time also bounds its end time.
    overlap_predicates = (
        f"(session_end >= {to_ts_sql(low - SESSION_GAP_SECONDS)} AND session_start <= {to_ts_sql(high + 2 * SESSION_GAP_SECONDS)})"
        for low, high in find_covering_ranges(
            incoming, wall_clock_seconds(F.col("session_start"))
        )
    )
    sessions_in_range = stored.filter(" OR ".join(overlap_predicates) or "false")
    return sessions_in_range.join(
        incoming.select("account_id").distinct(), "account_id", "left_semi"
    )


def _merge_intervals(intervals: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Aggregate intervals into one row per account and group."""
    return intervals.groupBy("account_id", *group_columns).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("tx_count").alias("tx_count"),
        F.sum("failed_count").alias("failed_count"),
        total("tx_value").alias("tx_value"),
        F.bool_or("is_new").alias("is_new"),
    )
