"""The eight standard reports and the reconciliation of their totals.

Values are gross turnover: amounts are summed as stored, without netting debits and credits or converting currencies.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.functions.banking import (
    SUSPICIOUS_SCORE,
    failed,
    safe_divide,
    is_successful,
    is_suspicious,
    total,
)
from bankmart.operators.frames import union_all
from bankmart.operators.lookup import join_lookups

LOOKUP_OUTCOMES = ("matched", "no_key", "unknown_key")


def aggregate_turnover(transactions: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate successful transactions into `tx_count` and `tx_value` per group."""
    successful = transactions.filter(is_successful())
    return successful.groupBy(*keys).agg(
        F.count("*").alias("tx_count"), total("amount").alias("tx_value")
    )


def roll_up(turnover: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up the result of `aggregate_turnover` to a coarser grain."""
    return turnover.groupBy(*keys).agg(
        F.sum("tx_count").alias("tx_count"), total("tx_value").alias("tx_value")
    )


def with_names(
    transactions: DataFrame,
    customers: DataFrame,
    channels: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Enrich transactions with the customer's `full_name` and the `channel_name`."""
    name_lookups = {
        "channel_id": channels.select("channel_id", "channel_name"),
        "customer_id": customers.select("customer_id", "full_name"),
    }
    return join_lookups(transactions, name_lookups, how, row_id="transaction_id")


def daily_transactions(transactions: DataFrame, dates: DataFrame) -> DataFrame:
    """Aggregate successful transaction volume and value per day, excluding days missing from the date dimension."""
    daily_turnover = aggregate_turnover(transactions, "date_id").join(dates, "date_id")
    return (
        roll_up(daily_turnover, "full_date", "week_of_year", "month_year_label")
        .withColumnRenamed("tx_count", "tx_volume")
        .orderBy(F.asc_nulls_last("full_date"))
    )


def top_customers(
    transactions: DataFrame, customers: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` customers in the customer dimension by turnover. Null turnover sorts first."""
    return (
        aggregate_turnover(transactions, "customer_id")
        .join(customers, "customer_id")
        .select(
            "customer_id",
            "full_name",
            "segment",
            F.col("tx_count").alias("tx_freq"),
            "tx_value",
        )
        .orderBy(F.desc_nulls_first("tx_value"), "customer_id")
        .limit(top_n)
    )


def segment_distribution(customers: DataFrame) -> DataFrame:
    """Count customers per segment, including inactive ones."""
    return customers.groupBy("segment").agg(F.count("*").alias("customer_count"))


def branch_performance(transactions: DataFrame, branches: DataFrame) -> DataFrame:
    """Aggregate turnover by branch name and region. Branches that share both are combined into one row."""
    branch_turnover = aggregate_turnover(transactions, "branch_id").join(
        branches, "branch_id"
    )
    return roll_up(branch_turnover, "branch_name", "region").orderBy(
        F.desc_nulls_first("tx_value")
    )


def channel_usage(
    transactions: DataFrame, channels: DataFrame, dates: DataFrame
) -> DataFrame:
    """Aggregate turnover by channel and week number, combining the same week across years."""
    daily_turnover = (
        aggregate_turnover(transactions, "channel_id", "date_id")
        .join(channels, "channel_id")
        .join(dates, "date_id")
    )
    return roll_up(
        daily_turnover, "channel_name", "is_digital", "week_of_year"
    ).orderBy(F.asc_nulls_last("week_of_year"))


def product_performance(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute turnover and mean closing balance per product, averaging over transactions rather than accounts."""
    account_totals = (
        transactions.filter(is_successful())
        .groupBy("account_id")
        .agg(
            F.count("*").alias("tx_count"),
            total("amount").alias("tx_value"),
            total("balance_after").alias("balance_sum"),
            F.count("balance_after").alias("balance_count"),
        )
    )
    return (
        account_totals.join(accounts, "account_id")
        .groupBy("product_name")
        .agg(
            F.sum("tx_count").alias("tx_count"),
            total("tx_value").alias("tx_value"),
            safe_divide(F.sum("balance_sum"), F.sum("balance_count")).alias(
                "avg_balance"
            ),
        )
        .orderBy(F.desc_nulls_first("tx_value"))
    )


def fraud_watchlist(
    fact: DataFrame,
    customers: DataFrame,
    channels: DataFrame,
    threshold: Decimal = SUSPICIOUS_SCORE,
    top_n: int = 20,
) -> DataFrame:
    """Return the `top_n` most suspicious transactions of any status. Confirmed fraud with a null score sorts first."""
    return (
        with_names(fact.filter(is_suspicious(threshold)), customers, channels)
        .orderBy(F.desc_nulls_first("fraud_score"), "transaction_id")
        .limit(top_n)
        .select(
            "transaction_code",
            "full_name",
            "channel_name",
            "amount",
            "status",
            "fraud_score",
        )
    )


def repeated_failures(transactions: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find accounts with at least `min_failures` failed transactions over all time. Null account ids form one group."""
    return (
        transactions.filter(failed())
        .groupBy("account_id")
        .agg(F.count("*").alias("failed_count"))
        .filter(F.col("failed_count") >= min_failures)
        .orderBy(F.desc("failed_count"), "account_id")
    )


def reconcile_turnover(
    transactions: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Break down turnover for each dimension by whether the join key is matched, null or unmatched.

    A dimension named `branch` is joined on `branch_id`. All dimensions are aggregated in a single scan.
    """
    join_keys = [F.col(f"{name}_id").alias(name) for name in dimensions]
    unpivoted = transactions.filter(is_successful()).unpivot(
        "amount", join_keys, "dimension", "key"
    )
    key_totals = unpivoted.groupBy("dimension", "key").agg(
        F.count("*").alias("tx_count"), total("amount").alias("tx_value")
    )
    dimension_keys = union_all(
        df.select(
            F.lit(name).alias("dimension"),
            F.col(f"{name}_id").alias("key"),
            F.lit(True).alias("is_known"),
        )
        for name, df in dimensions.items()
    )
    outcome = (
        F.when(F.col("key").isNull(), "no_key")
        .when(F.col("is_known"), "matched")
        .otherwise("unknown_key")
    )
    lookup_results = key_totals.join(
        dimension_keys, ["dimension", "key"], "left"
    ).withColumn("outcome", outcome)
    zero_count_rows = (
        transactions.sparkSession.tvf.explode(F.lit(list(dimensions)))
        .toDF("dimension")
        .select(
            "dimension",
            F.explode(F.lit(list(LOOKUP_OUTCOMES))).alias("outcome"),
            F.lit(0).alias("tx_count"),
        )
    )
    return roll_up(union_all([lookup_results, zero_count_rows]), "dimension", "outcome")
