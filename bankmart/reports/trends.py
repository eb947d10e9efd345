"""Transaction trends over time and across branches and channels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.banking import safe_divide, is_successful, total, sum_or_zero
from bankmart.reports.core import roll_up, aggregate_turnover

TRAILING_WEEKS = 13


def filter_dated_transactions(transactions: DataFrame) -> DataFrame:
    """Return transactions with a non-null booking date."""
    return transactions.filter(F.col("booking_date").isNotNull())


def transaction_growth(transactions: DataFrame) -> DataFrame:
    """Return turnover and growth per day, week and month. Growth is null if the previous period has no turnover."""
    day = F.col("booking_date")
    grain = F.col("grain")
    period_start = F.col("period_start")
    periods = aggregate_turnover(filter_dated_transactions(transactions), day).unpivot(
        ["tx_count", "tx_value"],
        [
            day.alias("day"),
            F.trunc(day, "week").alias("week"),
            F.trunc(day, "month").alias("month"),
        ],
        "grain",
        "period_start",
    )
    window = Window.partitionBy(grain).orderBy(period_start)
    previous_start = (
        F.when(grain == "day", period_start - 1)
        .when(grain == "week", period_start - 7)
        .otherwise(F.add_months(period_start, -1))
    )

    def compute_growth(measure: str) -> Column:
        previous_value = F.when(
            F.lag(period_start).over(window) == previous_start,
            F.lag(measure).over(window),
        )
        return safe_divide(F.col(measure) - previous_value, previous_value)

    return roll_up(periods, grain, period_start).select(
        grain,
        period_start,
        F.col("tx_count").alias("tx_volume"),
        "tx_value",
        compute_growth("tx_count").alias("volume_growth"),
        compute_growth("tx_value").alias("value_growth"),
    )


def branch_rank_in_region(transactions: DataFrame, branches: DataFrame) -> DataFrame:
    """Return each branch's ranks and turnover share within its region, including branches with no transactions."""
    region_window = Window.partitionBy("region")
    return (
        branches.select("branch_id", "branch_name", "region")
        .join(aggregate_turnover(transactions, "branch_id"), "branch_id", "left")
        .withColumns(
            {"tx_count": F.zeroifnull("tx_count"), "tx_value": F.zeroifnull("tx_value")}
        )
        .withColumns(
            {
                "value_rank": F.rank().over(region_window.orderBy(F.desc("tx_value"))),
                "count_rank": F.rank().over(region_window.orderBy(F.desc("tx_count"))),
                "value_share": safe_divide(
                    F.col("tx_value"), F.sum("tx_value").over(region_window)
                ),
            }
        )
    )


def digital_share_trend(transactions: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the digital share of successful transactions for each week and the 13-week window ending with it."""
    week = F.trunc("booking_date", "week").alias("week")
    weekly = aggregate_turnover(
        filter_dated_transactions(transactions), week, "channel_id"
    ).join(channels, "channel_id")
    # Explode each weekly row into one row per trailing window that includes it, starting with its own week.
    exploded = weekly.withColumn(
        "weeks_later", F.explode(F.sequence(F.lit(0), F.lit(TRAILING_WEEKS - 1)))
    )
    is_current = F.col("weeks_later") == 0
    is_digital = F.col("is_digital")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("tx_count")).otherwise(0))

    def sum_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("tx_value")))

    return (
        exploded.groupBy(
            F.date_add("week", 7 * F.col("weeks_later")).alias("week_start")
        )
        .agg(
            count_where(is_current).alias("tx_count"),
            count_where(is_current & is_digital).alias("digital_count"),
            safe_divide(
                count_where(is_current & is_digital), count_where(is_current)
            ).alias("digital_share"),
            safe_divide(
                sum_where(is_current & is_digital), sum_where(is_current)
            ).alias("digital_value_share"),
            safe_divide(count_where(is_digital), F.sum("tx_count")).alias(
                f"share_{TRAILING_WEEKS}_weeks"
            ),
        )
        .filter(F.col("tx_count") > 0)
    )


def channel_migration(transactions: DataFrame, channels: DataFrame) -> DataFrame:
    """Count customers by their primary (most used) channels in each pair of consecutive years."""
    usage = (
        filter_dated_transactions(transactions)
        .filter(is_successful() & F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.year("booking_date").alias("year"), "channel_id")
        .agg(F.count("*").alias("uses"))
        .join(channels, "channel_id")
    )
    primary_channel = F.min_by(
        F.struct("year", "channel_id", "is_digital"),
        F.struct(-F.col("uses"), "channel_id"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("year")
    return (
        usage.repartition("customer_id")
        .groupBy("customer_id", "year")
        .agg(primary_channel.alias("later"))
        .withColumn("earlier", F.lag("later").over(customer_window))
        .filter(F.col("earlier.year") == F.col("year") - 1)
        .groupBy(
            F.col("year").alias("to_year"),
            F.col("earlier.channel_id").alias("from_channel_id"),
            F.col("later.channel_id").alias("to_channel_id"),
        )
        .agg(
            F.count("*").alias("customer_count"),
            F.bool_and(F.col("later.is_digital") & ~F.col("earlier.is_digital")).alias(
                "went_digital"
            ),
        )
    )


def region_channel_month_cube(
    transactions: DataFrame, branches: DataFrame, channels: DataFrame
) -> DataFrame:
    """Build a cube of turnover and exact distinct customer counts over region, channel and month.

    `level` is a bitmask of the rolled-up dimensions: 4 for region, 2 for channel, 1 for month.
    """
    month = F.trunc("booking_date", "month").alias("month_start")
    return (
        aggregate_turnover(
            filter_dated_transactions(transactions),
            "branch_id",
            "channel_id",
            month,
            "customer_id",
        )
        .join(branches.select("branch_id", "region"), "branch_id")
        .join(channels.select("channel_id", "channel_name"), "channel_id")
        .cube("region", "channel_name", "month_start")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("tx_count").alias("tx_count"),
            total("tx_value").alias("tx_value"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
        .select(
            "level",
            "region",
            "channel_name",
            "month_start",
            "tx_count",
            "tx_value",
            "customer_count",
        )
    )
