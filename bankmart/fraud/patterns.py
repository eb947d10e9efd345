"""Suspicious patterns in account history. No detector shuffles all of an account's rows to a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.banking import (
    failed,
    has_account_and_time,
    safe_divide,
    is_successful,
    total,
)
from bankmart.functions.dates import SECONDS_PER_DAY, wall_clock_seconds
from bankmart.operators.lookup import join_lookups
from bankmart.operators.ordered import RANGE_ID, range_partition, trailing_sum
from bankmart.schemas import MONEY_TOTAL
from bankmart.sources.scratch import materialize


def velocity_alerts(
    transactions: DataFrame, window_seconds: int = 600, min_count: int = 5
) -> DataFrame:
    """Find transactions whose account has at least `min_count` transactions in the trailing window.

    All statuses count, and both window bounds are inclusive. Postings are pre-aggregated by account and
    second, then partitioned by account and day, with the end of each day replicated into the next. This
    limits a window partition to roughly one row per second of the day.
    """
    postings = transactions.filter(has_account_and_time()).select(
        "transaction_id", "account_id", "transaction_at", "amount"
    )
    second = F.col("second")
    event_day = F.floor(second / SECONDS_PER_DAY)
    last_day = F.floor((second + window_seconds) / SECONDS_PER_DAY)
    account_day_window = Window.partitionBy("account_id", "day").orderBy(second)
    measures = {
        "postings": F.count("*"),
        "amounts": F.count("amount"),
        "turnover": total("amount"),
    }
    bursts = (
        postings.groupBy("account_id", "transaction_at")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .withColumn("second", wall_clock_seconds(F.col("transaction_at")))
        .withColumn("day", F.explode(F.sequence(event_day, last_day)))
        .withColumns(
            {
                name: trailing_sum(name, account_day_window, window_seconds, 0)
                for name in measures
            }
        )
        .filter((F.col("day") == event_day) & (F.col("postings") >= min_count))
        .select(
            "account_id",
            "transaction_at",
            F.col("postings").alias("window_count"),
            F.when(F.col("amounts") > 0, F.col("turnover"))
            .cast(MONEY_TOTAL)
            .alias("window_value"),
        )
    )
    alerts = join_lookups(
        postings,
        {("account_id", "transaction_at"): materialize(bursts)},
        row_id="transaction_id",
    )
    return alerts.select(
        "transaction_id", "account_id", "transaction_at", "window_count", "window_value"
    )


def unusual_amounts(
    transactions: DataFrame,
    history_days: int = 365,
    min_history: int = 5,
    factor: int = 5,
) -> DataFrame:
    """Find successful postings above `factor` times their account's mean amount over the preceding days.

    Rolling totals are computed from daily aggregates per account. Only days whose maximum amount is an
    outlier are joined back to their postings.
    """
    postings = transactions.filter(is_successful() & (F.col("amount") > 0)).select(
        "transaction_id",
        "account_id",
        "amount",
        F.unix_date("booking_date").alias("day"),
    )
    account_window = Window.partitionBy("account_id").orderBy("day")
    history_count = F.col("history_count")
    history_sum = F.col("history_sum")

    def is_outlier(amount_col: str) -> Column:
        return (history_count >= min_history) & (
            F.col(amount_col) * history_count > factor * history_sum
        )

    outlier_days = (
        postings.dropna()
        .groupBy("account_id", "day")
        .agg(
            F.count("*").alias("postings"),
            total("amount").alias("turnover"),
            F.max("amount").alias("largest"),
        )
        .withColumns(
            {
                "history_count": trailing_sum(
                    "postings", account_window, history_days, 1
                ),
                "history_sum": trailing_sum(
                    "turnover", account_window, history_days, 1
                ).cast(MONEY_TOTAL),
            }
        )
        .filter(is_outlier("largest"))
        .select("account_id", "day", history_count, history_sum)
    )
    return (
        join_lookups(
            postings,
            {("account_id", "day"): materialize(outlier_days)},
            row_id="transaction_id",
        )
        .filter(is_outlier("amount"))
        .withColumn("history_mean", safe_divide(history_sum, history_count))
        .select(
            "transaction_id", "account_id", "amount", "history_count", "history_mean"
        )
    )


def failure_streaks(transactions: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find runs of consecutive failures per account, each with the success that ended it, if any.

    Failures belong to the same streak if they share the same next success. Partial streaks are computed
    within each range partition first, so only those at a partition boundary need to be merged.
    """
    order_cols = ["transaction_at", "transaction_id"]
    range_cols = ["account_id", *order_cols]
    attempts = transactions.filter(
        (is_successful() | failed()) & has_account_and_time()
    ).select(
        *range_cols,
        failed().alias("is_failure"),
        F.when(is_successful(), F.struct(*order_cols, "amount")).alias("success")
    )
    is_failure = F.col("is_failure")
    next_success = F.last("success", ignorenulls=True)

    descending_window = Window.partitionBy(RANGE_ID, "account_id").orderBy(
        *map(F.desc, order_cols)
    )
    partial_streaks = (
        range_partition(attempts, range_cols)
        .withColumns(
            {
                "success": next_success.over(descending_window),
                "is_first": F.lead(RANGE_ID).over(descending_window).isNull(),
            }
        )
        .filter(is_failure | F.col("is_first"))
        .groupBy(RANGE_ID, "account_id", "success")
        .agg(
            F.count_if(is_failure).alias("failures"),
            F.min(F.when(is_failure, F.struct(*order_cols))).alias("first_failure"),
            F.max(F.when(is_failure, F.col("transaction_at"))).alias("ended_at"),
            (F.bool_or("is_first") | F.col("success").isNull()).alias("at_seam"),
        )
        .filter(F.col("at_seam") | (F.col("failures") >= min_failures))
        .withColumn("inside_slice", F.when(~F.col("at_seam"), F.col(RANGE_ID)))
    )

    cross_partition_window = Window.partitionBy("account_id", "inside_slice").orderBy(
        F.desc(RANGE_ID), F.desc_nulls_first("success")
    )
    return (
        partial_streaks.withColumn("success", next_success.over(cross_partition_window))
        .groupBy("account_id", "inside_slice", "success")
        .agg(
            F.sum("failures").alias("failure_count"),
            F.min("first_failure").alias("first_failure"),
            F.max("ended_at").alias("ended_at"),
        )
        .filter(F.col("failure_count") >= min_failures)
        .selectExpr(
            "first_failure.transaction_id AS first_transaction_id",
            "account_id",
            "failure_count",
            "first_failure.transaction_at AS started_at",
            "ended_at",
            "success.transaction_id AS next_success_id",
            "success.amount AS next_success_amount",
        )
    )
