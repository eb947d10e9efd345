"""Features that compare each transaction with its account's historical baseline. No labels are used."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.banking import failed, has_account_and_time, safe_divide
from bankmart.functions.dates import wall_clock_seconds
from bankmart.operators.lookup import join_lookups
from bankmart.operators.ordered import trailing_sum
from bankmart.sources.scratch import materialize

SECONDS_PER_HOUR = 3_600


def with_behaviour_features(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Add features to `transactions`, a subset of `history`. A feature that cannot be computed is null.

    - `amount_excess`: the log amount minus the account's mean log amount over earlier hours
    - `balance_share`: the amount as a fraction of amount plus prior balance, in absolute values
    - `pace`: the account's transaction count in the current and previous clock hour, relative to its baseline
    - `recent_failures`: the account's failure count in those hours, relative to its baseline
    - `route`: channel and type combined; `channel` and `hour` as strings, for use as categorical features
    """
    log_amount = F.log1p(F.abs("amount"))
    clock_hour = F.floor(wall_clock_seconds(F.col("transaction_at")) / SECONDS_PER_HOUR)
    # The window runs over one pre-aggregated row per active hour, regardless of the account's transaction count.
    account_window = Window.partitionBy("account_id").orderBy("clock_hour")
    prior_window = account_window.rowsBetween(Window.unboundedPreceding, -1)

    def log_ratio_to_baseline(count_col: str, default_baseline: int) -> Column:
        return F.log1p(count_col) - F.log1p(
            F.coalesce(F.avg(count_col).over(prior_window), F.lit(default_baseline))
        )

    hourly_features = materialize(
        history.filter(has_account_and_time())
        .groupBy("account_id", clock_hour.alias("clock_hour"))
        .agg(
            F.count("*").alias("postings"),
            F.count_if(failed()).alias("failures"),
            F.count("amount").alias("amounts"),
            F.sum(log_amount).alias("log_sum"),
        )
        .withColumns(
            {
                name: trailing_sum(name, account_window, 1, 0)
                for name in ("postings", "failures")
            }
        )
        .select(
            "account_id",
            "clock_hour",
            safe_divide(
                F.sum("log_sum").over(prior_window), F.sum("amounts").over(prior_window)
            ).alias("usual_log_amount"),
            log_ratio_to_baseline("postings", default_baseline=1).alias("pace"),
            log_ratio_to_baseline("failures", default_baseline=0).alias(
                "recent_failures"
            ),
        )
    )
    with_hour = transactions.withColumn("clock_hour", clock_hour)
    return (
        join_lookups(
            with_hour,
            {("account_id", "clock_hour"): hourly_features},
            "left",
            row_id="transaction_id",
        )
        .withColumns(
            {
                "amount_excess": log_amount - F.col("usual_log_amount"),
                "balance_share": safe_divide(
                    F.abs("amount"), F.abs("amount") + F.abs("balance_before")
                ),
                "route": F.concat_ws("/", "channel_id", "transaction_type"),
                "channel": F.col("channel_id").cast("string"),
                "hour": F.col("transaction_hour").cast("string"),
            }
        )
        .drop("clock_hour", "usual_log_amount")
    )
