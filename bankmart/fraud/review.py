"""Review lists and summaries for fraud analysts."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.banking import (
    AMOUNT_BANDS,
    safe_divide,
    is_successful,
    total,
    sum_or_zero,
)
from bankmart.functions.dates import wall_clock_seconds
from bankmart.functions.draws import DeterministicRandom
from bankmart.operators.frames import null_safe_join
from bankmart.operators.ordered import compute_median_bounds
from bankmart.reports.core import with_names
from bankmart.sources.scratch import materialize

REVIEW_RATE = 0.012
REVIEW_SEED = 42
CANDIDATE_THRESHOLDS = [Decimal("0.05") * step for step in range(20)]


def high_value_transactions(
    fact: DataFrame,
    customers: DataFrame,
    channels: DataFrame,
    min_amount: int = AMOUNT_BANDS["Large"],
) -> DataFrame:
    """Return transactions of at least `min_amount`, including those with an unknown customer or channel."""
    return with_names(
        fact.filter(F.col("amount") >= min_amount), customers, channels, "left"
    ).select(
        "transaction_id",
        "transaction_code",
        "full_name",
        "channel_name",
        "amount",
        "status",
        "is_fraud",
        "fraud_score",
    )


def compute_hourly_fraud_rates(fact: DataFrame) -> DataFrame:
    """Compute transaction volume and fraud rate by hour and weekend flag, across all statuses."""
    return (
        fact.groupBy("transaction_hour", "is_weekend_transaction")
        .agg(
            F.count("*").alias("tx_count"),
            total("amount").alias("tx_value"),
            F.count_if("is_fraud").alias("fraud_count"),
        )
        .withColumn("fraud_rate", F.col("fraud_count") / F.col("tx_count"))
    )


def summarize_losses(
    transactions: DataFrame, labels: DataFrame, channels: DataFrame
) -> DataFrame:
    """Summarize cases, victims, losses and exact median time to detection by fraud type and channel."""
    group_cols = ["fraud_type", "channel_name"]
    delay = wall_clock_seconds(F.col("flagged_at")) - wall_clock_seconds(
        F.col("transaction_at")
    )
    cases = materialize(
        transactions.join(labels.filter("is_fraud"), "transaction_id")
        .join(channels, "channel_id", "left")
        .select(
            *group_cols,
            "customer_id",
            F.when(is_successful(), F.col("amount")).alias("loss"),
            delay.alias("delay")
        )
    )
    totals = cases.groupBy(*group_cols).agg(
        F.count("*").alias("case_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        sum_or_zero("loss").alias("loss_value"),
    )
    median = (F.col("lower_middle") + F.col("upper_middle")) / 2
    median_delays = compute_median_bounds(cases, group_cols, "delay").select(
        *group_cols, median.alias("median_delay_seconds")
    )
    return null_safe_join(totals, median_delays, group_cols, "left")


def evaluate_thresholds(labels: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute alert count, precision and recall for transactions scoring above each threshold.

    The `recall` denominator includes unscored confirmed fraud. Labels with no matching transaction are excluded.
    """
    counts_by_score = (
        labels.join(transactions, "transaction_id", "left_semi")
        .groupBy("fraud_score")
        .agg(F.count("*").alias("labels"), F.count_if("is_fraud").alias("frauds"))
    )
    exceeds_threshold = F.col("fraud_score") > F.col("threshold")
    alert_count, confirmed_count = (
        F.sum(F.when(exceeds_threshold, F.col(name)).otherwise(0))
        for name in ("labels", "frauds")
    )
    return (
        counts_by_score.withColumn(
            "threshold",
            F.explode(F.lit(CANDIDATE_THRESHOLDS).cast("array<decimal(3,2)>")),
        )
        .groupBy("threshold")
        .agg(
            alert_count.alias("alert_count"),
            confirmed_count.alias("confirmed_count"),
            safe_divide(confirmed_count, alert_count).alias("precision"),
            safe_divide(confirmed_count, F.sum("frauds")).alias("recall"),
        )
    )


def sample_for_review(
    transactions: DataFrame, rate: float = REVIEW_RATE, seed: int = REVIEW_SEED
) -> DataFrame:
    """Randomly sample successful transactions. Selection depends only on the seed and transaction ID."""
    return transactions.filter(
        is_successful()
        & DeterministicRandom(F.col("transaction_id"), seed).chance("review", rate)
    )
