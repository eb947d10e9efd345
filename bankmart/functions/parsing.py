"""Strict parsers for raw string columns. Values that do not match the expected format become null.

Spark's built-in casts are too lenient for banking data: they accept `2024` and `2024-03-05 tbc` as dates
and `yes` as true. Every parser here validates the format first.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Parser = Callable[[Column], Column]

# Strings treated as null in source files. These are the defaults of pandas' CSV reader.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EXPONENT = r"[eE][+-]?\d++"
_ROUNDS_TO_ZERO = 1e-40


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def nullify_missing_values(column_name: str) -> Column:
    """Replace any of `NULL_TOKENS` in the named string column with null."""
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return F.expr(
        f"CASE WHEN `{column_name}` NOT IN ({tokens}) THEN `{column_name}` END"
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date formatted exactly as `yyyy-MM-dd`."""
    return F.when(matches_fully(text, _DATE), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a wall-clock timestamp formatted exactly as `yyyy-MM-dd HH:mm:ss`."""
    return F.when(
        matches_fully(text, f"{_DATE} {_TIME}"), text.try_cast("timestamp_ntz")
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO date and optional time (minute to microsecond precision) after `T` or a space, ignoring any zone."""
    time_pattern = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?"
    zone_pattern = r"Z|[+-](?:0\d|1[0-5])(?::[0-5]\d)?"
    return F.regexp_extract(
        text, rf"\A({_DATE}(?:{time_pattern}|\z))(?:{zone_pattern})?\z", 1
    ).try_cast("timestamp_ntz")


def parse_flag(text: Column) -> Column:
    """Parse `true` (case-insensitive) as true and everything else, including null, as false."""
    return F.lower(text).eqNullSafe("true")


def is_number(text: Column, sql_type: str) -> Column:
    """Check whether the string matches the numeric format of `sql_type`, without checking its range."""
    pattern = (
        f"{_DECIMAL}(?:{_EXPONENT})?" if sql_type.startswith("decimal") else _INTEGER
    )
    return matches_fully(F.trim(text), pattern)


def parse_number(text: Column, sql_type: str) -> Column:
    """Parse an integer, or a decimal rounded half away from zero. Return null if malformed or out of range."""
    trimmed = F.trim(text)
    number = trimmed.try_cast(sql_type)
    if not sql_type.startswith("decimal"):
        return F.when(matches_fully(trimmed, _INTEGER), number)
    # Rounding `1e-999999999` as a decimal would allocate a billion-digit number.
    rounds_to_zero = F.abs(trimmed.try_cast("double")) < _ROUNDS_TO_ZERO
    scientific_value = F.when(rounds_to_zero, F.lit(0).cast(sql_type)).otherwise(number)
    return F.when(matches_fully(trimmed, _DECIMAL), number).when(
        matches_fully(trimmed, _DECIMAL + _EXPONENT), scientific_value
    )
