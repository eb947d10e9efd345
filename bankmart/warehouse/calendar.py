"""Generate date dimension rows for the calendar feed."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.dates import date_key, is_weekend, iso_weekday

# Month and day names are in Indonesian.
MONTH_NAMES = (
    "Januari",
    "Februari",
    "Maret",
    "April",
    "Mei",
    "Juni",
    "Juli",
    "Agustus",
    "September",
    "Oktober",
    "November",
    "Desember",
)
DAY_NAMES = ("Senin", "Selasa", "Rabu", "Kamis", "Jumat", "Sabtu", "Minggu")

# A holiday is either a specific date or a (month, day) pair that recurs annually.
Holiday = date | tuple[int, int]

# New Year, Labour Day, Independence Day and Christmas.
FIXED_HOLIDAYS = ((1, 1), (5, 1), (8, 17), (12, 25))


def build_calendar(
    spark: SparkSession,
    start_date: date,
    end_date: date,
    holidays: Collection[Holiday] = FIXED_HOLIDAYS,
) -> DataFrame:
    """Build one calendar row per day from `start_date` to `end_date`, inclusive."""
    offsets = spark.range(max((end_date - start_date).days + 1, 0))
    return with_calendar_attributes(
        offsets.select(F.date_add(F.lit(start_date), F.col("id").cast("int"))), holidays
    )


def build_missing_days(
    accounts: DataFrame,
    dates: DataFrame,
    holidays: Collection[Holiday] = FIXED_HOLIDAYS,
) -> DataFrame:
    """Build the calendar rows missing from `dates` between the earliest and latest account opening dates."""
    date_range = accounts.agg(
        F.sequence(
            F.unix_date(F.min("open_date")), F.unix_date(F.max("open_date"))
        ).alias("days")
    )
    days = date_range.select(F.explode("days").alias("day")).select(
        F.date_from_unix_date("day")
    )
    return with_calendar_attributes(days, holidays).join(dates, "date_id", "left_anti")


def with_calendar_attributes(
    days: DataFrame, holidays: Collection[Holiday]
) -> DataFrame:
    """Derive calendar attributes from a single-column DataFrame of dates, using ISO weeks but calendar years."""
    day = F.col("full_date")
    one_off_holidays = [holiday for holiday in holidays if isinstance(holiday, date)]
    annual_holidays = [
        holiday[0] * 100 + holiday[1]
        for holiday in holidays
        if not isinstance(holiday, date)
    ]
    return days.toDF("full_date").select(
        date_key(day).alias("date_id"),
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.element_at(F.lit(list(MONTH_NAMES)), F.month(day)).alias("month_name"),
        F.weekofyear(day).alias("week_of_year"),
        F.dayofmonth(day).alias("day_of_month"),
        iso_weekday(day).alias("day_of_week"),
        F.element_at(F.lit(list(DAY_NAMES)), iso_weekday(day)).alias("day_name"),
        is_weekend(day).alias("is_weekend"),
        (
            day.isin(one_off_holidays) | (date_key(day) % 10_000).isin(annual_holidays)
        ).alias("is_holiday"),
    )
