"""Approximate aggregations using sketches, whose size is fixed regardless of the row count per group."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.banking import is_successful

# 2^14 HyperLogLog (HLL) registers keep the standard error of distinct counts below 1%.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def active_customers(transactions: DataFrame) -> DataFrame:
    """Estimate the number of distinct customers with successful transactions per month and channel."""
    sketch = F.hll_sketch_agg("customer_id", DISTINCT_SKETCH_BITS)
    return (
        transactions.filter(
            is_successful()
            & F.col("customer_id").isNotNull()
            & F.col("booking_date").isNotNull()
        )
        .groupBy(F.trunc("booking_date", "month").alias("month_start"), "channel_id")
        .agg(
            F.count("*").alias("tx_count"),
            F.hll_sketch_estimate(sketch).alias("active_customers"),
        )
    )


def rolling_active_accounts(
    transactions: DataFrame, dates: DataFrame, window_days: int = 30
) -> DataFrame:
    """Estimate distinct accounts with successful transactions in the rolling window ending on each calendar day.

    Transactions are aggregated into one HLL sketch per day; only the sketches are replicated across windows.
    """
    daily_sketches = (
        transactions.filter(is_successful() & F.col("account_id").isNotNull())
        .groupBy("booking_date")
        .agg(
            F.count("*").alias("tx_count"),
            F.hll_sketch_agg("account_id", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    rolling_counts = (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("booking_date", "days_later").alias("full_date"))
        .agg(
            F.sum("tx_count").alias("tx_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_accounts"),
        )
    )
    return (
        dates.select("full_date")
        .dropna()
        .distinct()
        .join(rolling_counts, "full_date", "left")
        .fillna(0)
    )


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of successful transaction amounts per type and channel."""
    percentiles = F.percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        transactions.filter(is_successful() & F.col("amount").isNotNull())
        .groupBy("transaction_type", "channel_id")
        .agg(
            F.count("*").alias("tx_count"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def busiest_accounts(transactions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy-hitter accounts with more than `min_share` of all transactions, without counting every account.

    At this size, the frequent-items sketch has an error below 20% of `min_share`. A threshold of 75% of
    `min_share` therefore gives no false negatives and excludes every account below half of `min_share`.
    """
    share_threshold = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    top_accounts = F.expr(f"approx_top_k(account_id, {top_k}, {max_items_tracked})")
    return (
        transactions.filter(F.col("account_id").isNotNull())
        .agg(top_accounts.alias("leaders"), F.count("*").alias("postings"))
        .select("postings", F.inline("leaders").alias("account_id", "estimated_count"))
        .filter(F.col("estimated_count") > share_threshold * F.col("postings"))
        .drop("postings")
    )
