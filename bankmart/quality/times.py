"""Distinguish invalid transaction timestamps from alternative ISO formats that the strict load quarantines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.parsing import parse_iso_time, parse_time


def audit_timestamp_parsing(staged_transactions: DataFrame) -> DataFrame:
    """Return each transaction's raw timestamp and its value as parsed by a load with `iso_times`.

    `outcome` is `strict` if every load accepts it, `iso` if it needs `iso_times`, otherwise `invalid` or `missing`.
    """
    raw_timestamp = F.col("time_text")
    transaction_at = F.col("transaction_at")
    outcome = (
        F.when(raw_timestamp.isNull(), "missing")
        .when(parse_time(raw_timestamp).isNotNull(), "strict")
        .when(transaction_at.isNotNull(), "iso")
        .otherwise("invalid")
    )
    return (
        staged_transactions.select("transaction_id", transaction_at.alias("time_text"))
        .withColumn("transaction_at", parse_iso_time(raw_timestamp))
        .withColumns(
            {
                "transaction_hour": F.hour(transaction_at).cast("smallint"),
                "outcome": outcome,
            }
        )
    )
