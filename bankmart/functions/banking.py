"""Banking business rules: statuses, bands, posting direction and code formats."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankmart.functions.dates import date_key
from bankmart.schemas import MONEY_TOTAL

# Transaction types that debit an account. All other types are credits.
DEBIT_TYPES = ("DEBIT", "TRANSFER_OUT", "TARIK_TUNAI", "PEMBAYARAN")

# Scores above this threshold are suspicious even if fraud has not been confirmed.
SUSPICIOUS_SCORE = Decimal("0.7")

# Band names mapped to exclusive upper bounds. The top band is unbounded and is named at the call site.
CREDIT_BANDS = {"Poor": 580, "Fair": 670, "Good": 740, "Very Good": 800}
SALARY_BANDS = {
    "Low": 5_000_000,
    "Lower Middle": 15_000_000,
    "Middle": 30_000_000,
    "Upper Middle": 50_000_000,
}
TENURE_BANDS = {"New (<1y)": 1, "Growing (1-3y)": 3, "Established (3-7y)": 7}
AMOUNT_BANDS = {
    "Micro": 100_000,
    "Small": 1_000_000,
    "Medium": 5_000_000,
    "Large": 20_000_000,
}


def assign_band(value: Column, upper_bounds: Mapping[str, int], top: str) -> Column:
    """Return the first band whose upper bound exceeds the value, or `top` if none does or the value is null."""
    return F.coalesce(
        *(F.when(value < bound, name) for name, bound in upper_bounds.items()),
        F.lit(top),
    )


def credit_score_segment(score: Column) -> Column:
    return assign_band(score, CREDIT_BANDS, top="Exceptional")


def salary_segment(salary: Column) -> Column:
    return assign_band(salary, SALARY_BANDS, top="High")


def tenure_segment(years: Column) -> Column:
    return assign_band(years, TENURE_BANDS, top="Loyal (7y+)")


def amount_segment(amount: Column) -> Column:
    return assign_band(amount, AMOUNT_BANDS, top="Very Large")


def status_is(status: Column, value: str) -> Column:
    """Check whether the uppercased status equals `value`, which must be uppercase. Never null."""
    return F.upper(status).eqNullSafe(value)


def is_business_day(weekend_text: Column, holiday_text: Column) -> Column:
    """Check whether both flags are `false`. A missing or invalid flag is treated as a non-business day."""
    return F.lower(weekend_text).eqNullSafe("false") & F.lower(holiday_text).eqNullSafe(
        "false"
    )


def is_debit(transaction_type: Column) -> Column:
    """Check whether the transaction type is a debit (case-insensitive). Never null."""
    return F.upper(transaction_type).isin(*DEBIT_TYPES).eqNullSafe(True)


def balance_after(before: Column, amount: Column, transaction_type: Column) -> Column:
    """Return the balance after applying a posting."""
    return F.when(is_debit(transaction_type), before - amount).otherwise(
        before + amount
    )


def is_successful() -> Column:
    """Check whether a fact row has status `SUCCESS`."""
    return F.col("status") == "SUCCESS"


def failed() -> Column:
    """Check whether a fact row has status `FAILED`."""
    return F.col("status") == "FAILED"


def has_account_and_time() -> Column:
    """Check whether a fact row has the account ID and timestamp needed to order it in the account's history."""
    return F.col("account_id").isNotNull() & F.col("transaction_at").isNotNull()


def is_suspicious(threshold: Decimal = SUSPICIOUS_SCORE) -> Column:
    """Check whether a fact row is confirmed fraud or scores above the threshold."""
    return F.col("is_fraud") | (F.col("fraud_score") > threshold)


def total(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, returning null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal rounding. Return null if `denominator` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def format_business_code(prefix: str, number: Column, width: int) -> Column:
    """Concatenate a prefix and a non-negative number, zero-padded to at least `width` digits without truncation."""
    digits = number.cast("string")
    return F.concat(
        F.lit(prefix), F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")
    )


def customer_code(customer_id: Column) -> Column:
    return format_business_code("CST", customer_id, 6)


def account_no(account_id: Column) -> Column:
    return format_business_code("000", account_id, 8)


def transaction_code(transaction_id: Column) -> Column:
    return format_business_code("TRX", transaction_id, 10)


def reference_no(transaction_id: Column, booking_date: Column) -> Column:
    return F.concat(
        format_business_code("REF", date_key(booking_date), 8),
        format_business_code("", transaction_id, 8),
    )
