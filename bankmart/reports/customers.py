"""Customer-level reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions import banking
from bankmart.functions.banking import (
    failed,
    safe_divide,
    is_successful,
    total,
    sum_or_zero,
)
from bankmart.functions.dates import months_apart
from bankmart.operators.ordered import rank_values
from bankmart.reports.core import aggregate_turnover
from bankmart.sources.scratch import materialize

TOP_SCORE = 5


def most_active_customers(
    transactions: DataFrame, customers: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` customers in each segment by successful transaction count.

    Spark applies the window group limit within each task before the shuffle, so the large retail segment
    is never fully sorted in a single partition.
    """
    segment_window = Window.partitionBy("segment").orderBy(
        F.desc("tx_count"), "customer_id"
    )
    return (
        aggregate_turnover(transactions, "customer_id")
        .join(customers, "customer_id")
        .withColumn("position", F.row_number().over(segment_window))
        .filter(F.col("position") <= top_n)
        .select(
            "customer_id",
            "full_name",
            "segment",
            "position",
            F.col("tx_count").alias("tx_freq"),
            "tx_value",
        )
    )


def customer_360(
    customers: DataFrame, accounts: DataFrame, fact: DataFrame
) -> DataFrame:
    """Build one profile per customer: account counts, successful transactions, main channel, failures and fraud."""
    account_counts = accounts.groupBy("customer_id").agg(
        F.count("*").alias("account_count"),
        F.count_if(~F.col("is_closed")).alias("open_account_count"),
    )
    success_date = F.when(is_successful(), F.col("booking_date"))
    channel_activity = fact.groupBy("customer_id", "channel_id").agg(
        F.count_if(is_successful()).alias("successes"),
        total(F.when(is_successful(), F.col("amount"))).alias("turnover"),
        F.min(success_date).alias("first_date"),
        F.max(success_date).alias("last_date"),
        F.count_if(failed()).alias("failures"),
        F.count_if("is_fraud").alias("frauds"),
    )
    is_channel_used = F.col("channel_id").isNotNull() & (F.col("successes") > 0)
    channel_usage_order = F.when(
        is_channel_used, F.struct(-F.col("successes"), "channel_id")
    )
    customer_activity = channel_activity.groupBy("customer_id").agg(
        F.sum("successes").alias("tx_count"),
        total("turnover").alias("tx_value"),
        F.min("first_date").alias("first_tx_date"),
        F.max("last_date").alias("last_tx_date"),
        F.min_by("channel_id", channel_usage_order).alias("main_channel_id"),
        F.sum("failures").alias("failed_count"),
        F.sum("frauds").alias("fraud_count"),
    )
    return (
        customers.select("customer_id", "segment")
        .join(account_counts, "customer_id", "left")
        .join(customer_activity, "customer_id", "left")
        .fillna(
            0,
            [
                "account_count",
                "open_account_count",
                "tx_count",
                "failed_count",
                "fraud_count",
            ],
        )
    )


def customer_rfm(
    transactions: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Score each transacting customer from 1 to 5 on recency, frequency and monetary value (RFM).

    Each score is an exact quintile based on the number of customers with a strictly worse value.
    Scoring needs four thresholds per measure, so at most twelve values are collected to the driver.
    """
    measures = materialize(
        transactions.filter(is_successful() & (F.col("booking_date") <= as_of))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("booking_date")).alias("recency_days"),
            F.count("*").alias("tx_count"),
            sum_or_zero("amount").alias("tx_value"),
        )
        .join(customers.select("customer_id"), "customer_id")
    )
    ranking_exprs = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("tx_count"),
        "value_score": F.col("tx_value"),
    }
    unpivoted = measures.unpivot(
        [],
        [expr.alias(name) for name, expr in ranking_exprs.items()],
        "measure",
        "merit",
    )
    thresholds = (
        rank_values(unpivoted, ["measure"], "merit")
        .withColumn("score", 1 + F.expr(f"{TOP_SCORE} * smaller DIV group_size"))
        .filter(F.col("score") > 1)
        .groupBy("measure", "score")
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        cutoffs = sorted(
            (row for row in thresholds if row.measure == name),
            key=lambda row: -row.score,
        )
        return F.coalesce(
            *(
                F.when(ranking_exprs[name] >= cutoff.lowest, cutoff.score)
                for cutoff in cutoffs
            ),
            F.lit(1),
        )

    return measures.withColumns(
        {name: build_score_column(name) for name in ranking_exprs}
    )


def credit_salary_matrix(
    staged_customers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute customer count, turnover and failure rate by credit score band and salary band.

    A null score or salary falls into the top band; `unscored_count` reports how many customers this affects.
    """
    customer_activity = transactions.groupBy("customer_id").agg(
        F.count("*").alias("attempts"),
        total(F.when(is_successful(), F.col("amount"))).alias("turnover"),
        F.count_if(failed()).alias("failures"),
    )
    score = F.col("credit_score")
    salary = F.col("estimated_salary")
    return (
        staged_customers.join(customer_activity, "customer_id", "left")
        .groupBy(
            banking.credit_score_segment(score).alias("credit_score_segment"),
            banking.salary_segment(salary).alias("salary_segment"),
        )
        .agg(
            F.count("*").alias("customer_count"),
            F.count_if(score.isNull() | salary.isNull()).alias("unscored_count"),
            F.zeroifnull(F.sum("attempts")).alias("tx_count"),
            total("turnover").alias("success_value"),
            safe_divide(F.sum("failures"), F.sum("attempts")).alias("failure_rate"),
        )
    )


def cohort_retention(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute the share of each monthly registration cohort that transacts in each month from registration on."""
    customer_cohorts = customers.select(
        "customer_id", F.trunc("registration_date", "month").alias("cohort_month")
    ).dropna()
    active_months = (
        transactions.filter(is_successful())
        .select("customer_id", F.trunc("booking_date", "month").alias("month"))
        .distinct()
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return (
        active_months.join(customer_cohorts, "customer_id")
        .filter(F.col("month") >= F.col("cohort_month"))
        .groupBy(
            "cohort_month",
            months_apart(F.col("cohort_month"), F.col("month")).alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"))
        .join(cohort_sizes, "cohort_month")
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )
