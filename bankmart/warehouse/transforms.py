"""Transform staging tables into warehouse dimensions and facts.

Each transform preserves every row and sets unconvertible values to null. Row validation is handled
by `bankmart.warehouse.load`.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart import schemas
from bankmart.functions import banking
from bankmart.functions.dates import date_key, is_weekend, month_year_label, whole_years
from bankmart.functions.parsing import Parser, parse_date, parse_flag, parse_time
from bankmart.schemas import Table

ReadTable = Callable[[Table], DataFrame]

LABEL_COLUMNS = ("is_fraud", "fraud_type", "fraud_score")


def dim_branches(staging_df: DataFrame, as_of: date) -> DataFrame:
    """Build the branch dimension, adding branch age in completed years."""
    typed_df = staging_df.withColumns(
        {
            "open_date": parse_date(F.col("open_date")),
            "is_active": parse_flag(F.col("is_active")),
        }
    )
    return typed_df.withColumn(
        "branch_age_years", whole_years(F.col("open_date"), F.lit(as_of))
    )


def dim_channels(staging_df: DataFrame) -> DataFrame:
    """Build the channel dimension, normalizing the category to uppercase."""
    return staging_df.withColumns(
        {
            "channel_category": F.upper("channel_category"),
            "is_digital": parse_flag(F.col("is_digital")),
        }
    )


def dim_date(staging_df: DataFrame) -> DataFrame:
    """Build the date dimension with a business-day flag and month label. Staged weeks and months are used as is."""
    typed_df = staging_df.withColumns(
        {
            "full_date": parse_date(F.col("full_date")),
            "is_weekend": parse_flag(F.col("is_weekend")),
            "is_holiday": parse_flag(F.col("is_holiday")),
            "is_business_day": banking.is_business_day(
                F.col("is_weekend"), F.col("is_holiday")
            ),
        }
    )
    return typed_df.withColumn("month_year_label", month_year_label(F.col("full_date")))


def dim_customers(staging_df: DataFrame, as_of: date) -> DataFrame:
    """Build the customer dimension with age and segments. Salary is segmented before it is rounded to cents."""
    typed_df = staging_df.withColumns(
        {
            "birth_date": parse_date(F.col("birth_date")),
            "registration_date": parse_date(F.col("registration_date")),
            "is_active": parse_flag(F.col("is_active")),
        }
    )
    return typed_df.withColumns(
        {
            "estimated_salary": F.col("estimated_salary").try_cast(schemas.MONEY),
            "age": whole_years(F.col("birth_date"), F.lit(as_of)),
            "credit_score_segment": banking.credit_score_segment(F.col("credit_score")),
            "salary_segment": banking.salary_segment(F.col("estimated_salary")),
        }
    )


def dim_accounts(staging_df: DataFrame, as_of: date) -> DataFrame:
    """Build the account dimension. Account age is measured to the close date, if any, regardless of status."""
    rate_type = schemas.DIM_ACCOUNTS.columns["interest_rate"]
    typed_df = staging_df.withColumns(
        {
            "open_date": parse_date(F.col("open_date")),
            "close_date": parse_date(F.col("close_date")),
            "interest_rate": F.col("interest_rate").try_cast(rate_type),
            "is_closed": banking.status_is(F.col("status"), "CLOSED"),
        }
    )
    age = whole_years(F.col("open_date"), F.coalesce("close_date", F.lit(as_of)))
    with_age_df = typed_df.withColumn("account_age_years", age)
    return with_age_df.withColumn(
        "tenure_segment", banking.tenure_segment(F.col("account_age_years"))
    )


def cast_transactions(
    staging_df: DataFrame, time_parser: Parser = parse_time
) -> DataFrame:
    """Derive the fact columns that do not depend on fraud labels, plus `booking_date`, the source of `date_id`."""
    typed_df = staging_df.withColumns(
        {
            "booking_date": parse_date(F.col("transaction_date")),
            "transaction_at": time_parser(F.col("transaction_at")),
            "transaction_type": F.upper("transaction_type"),
            "status": F.upper("status"),
            "is_success": banking.status_is(F.col("status"), "SUCCESS"),
        }
    )
    return typed_df.drop("transaction_date").withColumns(
        {
            "date_id": date_key(F.col("booking_date")),
            "transaction_hour": F.hour("transaction_at").cast("smallint"),
            "is_weekend_transaction": is_weekend(F.col("booking_date")),
            "amount_segment": banking.amount_segment(F.col("amount")),
        }
    )


def with_foreign_keys(staging_df: DataFrame) -> DataFrame:
    """Add `date_id` to staged transactions. It is the only foreign key that is derived rather than staged."""
    if "transaction_date" not in staging_df.columns:
        return staging_df
    return staging_df.withColumn(
        "date_id", date_key(parse_date(F.col("transaction_date")))
    )


def cast_labels(staging_df: DataFrame) -> DataFrame:
    """Parse the `is_fraud` flag and `flagged_at` timestamp of staged fraud labels."""
    return staging_df.drop("transaction_code").withColumns(
        {
            "is_fraud": parse_flag(F.col("is_fraud")),
            "flagged_at": parse_time(F.col("flagged_at")),
        }
    )


def with_labels(transactions_df: DataFrame, staging_labels_df: DataFrame) -> DataFrame:
    """Left join fraud labels to transactions. Unlabelled transactions are treated as non-fraudulent."""
    joined_df = transactions_df.join(
        staging_labels_df.select("transaction_id", *LABEL_COLUMNS),
        "transaction_id",
        "left",
    )
    return joined_df.withColumn("is_fraud", parse_flag(F.col("is_fraud")))


def fact_transaction(staging_df: DataFrame, staging_labels_df: DataFrame) -> DataFrame:
    """Build the fact table with one row per staged transaction, ignoring unmatched labels."""
    return with_labels(cast_transactions(staging_df), staging_labels_df).select(
        *schemas.FACT.columns
    )


def build_warehouse_table(
    table: Table, staging_df: DataFrame, read_table: ReadTable, as_of: date
) -> DataFrame:
    """Build a warehouse table from its staging rows. `read_table` loads the fraud labels for the fact table."""
    match table:
        case schemas.DIM_BRANCHES:
            return dim_branches(staging_df, as_of)
        case schemas.DIM_CHANNELS:
            return dim_channels(staging_df)
        case schemas.DIM_DATE:
            return dim_date(staging_df)
        case schemas.DIM_CUSTOMERS:
            return dim_customers(staging_df, as_of)
        case schemas.DIM_ACCOUNTS:
            return dim_accounts(staging_df, as_of)
        case schemas.FACT:
            return fact_transaction(staging_df, read_table(schemas.STG_LABELS))
    raise ValueError(f"{table.name} is not a warehouse table")
