"""Daily transaction volume forecasts per channel.

The bank-wide total is modelled first, by Poisson regression on trend and calendar features, because a small
channel has too few transactions to estimate holiday effects. The total is then allocated by recent channel share.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.banking import safe_divide, is_successful
from bankmart.sources.scratch import materialize
from bankmart.warehouse.calendar import build_calendar

# Salaries and bills raise volume from this day of the month through the first of the next month.
PAYDAY = 25

# Half-life of the exponential decay that weights past days when computing a channel's share.
SHARE_HALF_LIFE_DAYS = 60


def channel_volume_forecast(
    transactions: DataFrame,
    channels: DataFrame,
    dates: DataFrame,
    first_day: date,
    last_day: date,
    horizon_days: int,
) -> DataFrame:
    """Train on `first_day` to `last_day` and return forecast and actual volumes for the next `horizon_days` days."""
    day = F.col("full_date")
    forecast_end = last_day + timedelta(horizon_days)
    volumes = materialize(
        transactions.filter(
            is_successful() & F.col("booking_date").between(first_day, forecast_end)
        )
        .groupBy("channel_id", F.col("booking_date").alias("full_date"))
        .agg(F.count("*").alias("volume"))
        .join(channels, "channel_id", "left_semi")
    )
    history = volumes.filter(day <= last_day)
    predicted_totals = _forecast_daily_totals(
        history, dates, first_day, last_day, forecast_end
    )

    weight = F.pow(0.5, F.datediff(F.lit(last_day), day) / SHARE_HALF_LIFE_DAYS)
    weighted_total = (
        predicted_totals.filter(day <= last_day)
        .agg(F.sum(weight * F.col("expected")))
        .scalar()
    )
    weighted_volumes = history.groupBy("channel_id").agg(
        F.sum(weight * F.col("volume")).alias("weighted_volume")
    )
    channel_share = safe_divide(F.col("weighted_volume"), weighted_total)
    return (
        channels.select(
            "channel_id",
            F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("days_ahead"),
        )
        .withColumn("full_date", F.date_add(F.lit(last_day), "days_ahead"))
        .join(predicted_totals, "full_date")
        .join(weighted_volumes, "channel_id", "left")
        .join(volumes, ["channel_id", "full_date"], "left")
        .select(
            "channel_id",
            day.alias("forecast_date"),
            F.zeroifnull("volume").alias("actual_count"),
            F.zeroifnull(F.col("expected") * channel_share).alias("forecast_count"),
        )
    )


def _forecast_daily_totals(
    history: DataFrame,
    dates: DataFrame,
    first_day: date,
    last_day: date,
    forecast_end: date,
) -> DataFrame:
    """Predict the total volume across channels (`expected`) for each day of the training and forecast periods."""
    day = F.col("full_date")
    day_of_month = F.col("day_of_month")
    features = [
        F.datediff(day, F.lit(last_day)) / 365,
        F.col("is_holiday").eqNullSafe(True),
        (day_of_month >= PAYDAY) | (day_of_month == 1),
        *(F.col("day_of_week") == weekday for weekday in range(2, 8)),
    ]
    daily_features = materialize(
        build_calendar(history.sparkSession, first_day, forecast_end)
        .drop("is_holiday")
        .join(dates.select("date_id", "is_holiday"), "date_id", "left")
        .join(
            history.groupBy(day).agg(F.sum("volume").alias("volume")),
            "full_date",
            "left",
        )
        .select(
            day,
            F.zeroifnull("volume").cast("double").alias("label"),
            array_to_vector(
                F.array(*(feature.cast("double") for feature in features))
            ).alias("features"),
        )
    )
    if history.isEmpty():
        return daily_features.select(day, F.lit(0.0).alias("expected"))
    regression = GeneralizedLinearRegression(
        family="poisson", regParam=1e-4, tol=1e-4, predictionCol="expected"
    )
    return (
        regression.fit(daily_features.filter(day <= last_day))
        .transform(daily_features)
        .select(day, "expected")
    )
