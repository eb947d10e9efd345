"""Calendar arithmetic on dates and wall-clock timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def date_key(day: Column) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    key = F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)
    # Spark filters out null keys before a join. This form makes that filter parse the date once, not three times.
    return F.when(day.isNotNull(), F.zeroifnull(key).cast("bigint"))


def date_from_key(key: Column) -> Column:
    """Convert a yyyyMMdd integer key to a date. Inverse of `date_key`."""
    return F.make_date(
        (key / 10_000).cast("int"),
        (key % 10_000 / 100).cast("int"),
        (key % 100).cast("int"),
    )


def whole_years(start: Column, end: Column) -> Column:
    """Count full years, negative if the dates are reversed. 29 February rolls to 1 March in non-leap years."""
    return ((date_key(end) - date_key(start)) / 10_000).cast("smallint")


def months_apart(start: Column, end: Column) -> Column:
    """Count the month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_starts(start: Column, end: Column) -> Column:
    """Return the first day of each month from `start` to `end`, inclusive. `end` must not precede `start`."""
    offsets = F.sequence(F.lit(0), months_apart(start, end))
    return F.transform(
        offsets, lambda offset: F.add_months(F.trunc(start, "month"), offset)
    )


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def is_weekend(day: Column) -> Column:
    """Check whether the date is a Saturday or Sunday. Return false for null."""
    return iso_weekday(day).isin(6, 7).eqNullSafe(True)


def month_year_label(day: Column) -> Column:
    """Format a date as an English month and year, such as `May 2024`."""
    return F.concat(
        F.monthname(day), F.lit(" "), F.lpad(F.year(day).cast("string"), 4, "0")
    )


def wall_clock_seconds(timestamp: Column) -> Column:
    """Return wall-clock seconds since 1970-01-01, ignoring daylight saving transitions."""
    return (timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("bigint")
