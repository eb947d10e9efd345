"""Checks for staged rows that violate the warehouse's constraints, which Parquet cannot enforce."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart import schemas
from bankmart.functions.bitmaps import bit_mask, block_index, decode_bitmap
from bankmart.functions.parsing import Parser, parse_date, parse_time
from bankmart.operators.frames import finding_when, explode_findings, union_all
from bankmart.operators.lookup import join_lookups
from bankmart.schemas import Table
from bankmart.warehouse.transforms import with_foreign_keys

# Maximum string length, in code points, that the warehouse accepts for each staging column.
LENGTH_LIMITS = {
    schemas.STG_BRANCHES: {
        "branch_code": 20,
        "branch_name": 100,
        "city": 50,
        "province": 50,
        "region": 50,
        "branch_type": 10,
    },
    schemas.STG_CHANNELS: {
        "channel_code": 20,
        "channel_name": 50,
        "channel_category": 20,
        "description": 200,
    },
    schemas.STG_DATES: {"month_name": 20, "day_name": 20},
    schemas.STG_CUSTOMERS: {
        "customer_code": 20,
        "full_name": 100,
        "gender": 1,
        "email": 100,
        "phone": 20,
        "segment": 20,
        "job_segment": 50,
        "city": 50,
        "province": 50,
    },
    schemas.STG_ACCOUNTS: {
        "account_no": 20,
        "account_type": 20,
        "product_name": 50,
        "currency": 5,
        "status": 10,
    },
    schemas.STG_TRANSACTIONS: {
        "transaction_code": 20,
        "transaction_type": 20,
        "status": 10,
        "reference_no": 30,
    },
    schemas.STG_LABELS: {"fraud_type": 30},
}

# Staging columns whose type conversion can fail, mapped to their target types.
CONVERSIONS = {
    schemas.STG_BRANCHES: {"open_date": "date"},
    schemas.STG_DATES: {"full_date": "date"},
    schemas.STG_CUSTOMERS: {
        "birth_date": "date",
        "registration_date": "date",
        "estimated_salary": schemas.MONEY,
    },
    schemas.STG_ACCOUNTS: {
        "open_date": "date",
        "close_date": "date",
        "interest_rate": schemas.DIM_ACCOUNTS.columns["interest_rate"],
    },
    schemas.STG_TRANSACTIONS: {
        "transaction_date": "date",
        "transaction_at": "timestamp_ntz",
    },
}

# Source systems leave this date empty while an account is open.
OPTIONAL_COLUMNS = {"close_date"}


def find_key_violations(
    df: DataFrame, key: str, group_by: tuple[str, ...] = ()
) -> DataFrame:
    """Find null and duplicate keys per `group_by` group, as `key_value`, `violation` and `line_count`."""
    counts_df = df.groupBy(*group_by, F.col(key).alias("key_value")).agg(
        F.count("*").alias("line_count")
    )
    violation = F.when(F.col("key_value").isNull(), "null_key").when(
        F.col("line_count") > 1, "repeated_key"
    )
    return counts_df.select(
        *group_by, "key_value", violation.alias("violation"), "line_count"
    ).dropna(subset="violation")


def build_domain_rules(
    table: Table, time_parser: Parser = parse_time
) -> list[tuple[str, str, Column]]:
    """Build a (column name, rule name, violation condition) tuple for each constraint on a staging column."""
    limits = LENGTH_LIMITS[table].items()
    length_rules = [
        (name, "too_long", F.expr(f"length({name}) > {limit}"))
        for name, limit in limits
    ]
    return length_rules + _build_conversion_rules(table, time_parser)


def domain_violations(staged_df: DataFrame, table: Table) -> DataFrame:
    """Find staged values that are too long, are invalid dates or timestamps, or overflow their warehouse type."""
    findings = [
        finding_when(is_invalid, column_name=name, rule=rule)
        for name, rule, is_invalid in build_domain_rules(table)
    ]
    return explode_findings(staged_df, _row_identity_columns(table), findings)


def find_conversion_errors(staged_df: DataFrame, table: Table) -> DataFrame:
    """Find staged values that fail type conversion and would load as null, each with its `raw_value`."""
    findings = [
        finding_when(
            is_invalid,
            column_name=name,
            rule=rule,
            raw_value=F.col(name).cast("string"),
        )
        for name, rule, is_invalid in _build_conversion_rules(table)
    ]
    return explode_findings(staged_df, _row_identity_columns(table), findings)


def mark_orphans(
    df: DataFrame, key: str, parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return `df` joined to its parent tables, and an orphan condition (non-null and unmatched) per foreign key."""
    lookups = {
        name: parent.selectExpr(name, f"true AS _has_{name}")
        for name, parent in parents.items()
    }
    conditions = {
        name: F.expr(f"{name} IS NOT NULL AND _has_{name} IS NULL") for name in parents
    }
    return join_lookups(df, lookups, "left", row_id=key), conditions


def find_violating_values(
    df: DataFrame, key: str, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Find orphaned foreign keys and all keys in bitmap blocks containing a duplicate, as `column_name` and `value`.

    Uses one scan and no join. Values are aggregated before the shuffle, so a hot value costs one row per task.
    """
    key_cols = [key, *parents]
    value = F.col("value")
    used_bits = F.col("used")
    values_df = df.select(
        F.posexplode(F.array(*key_cols)).alias("column", "value")
    ).withColumn("used", bit_mask(value))
    parent_key_dfs = (
        parent.selectExpr(f"{key_cols.index(name)} AS `column`", f"{name} AS value")
        for name, parent in parents.items()
    )
    return (
        union_all([values_df, *parent_key_dfs])
        .filter(value.isNotNull())
        .groupBy("column", block_index(value).alias("block"))
        .agg(
            F.count(used_bits).alias("uses"),
            F.bit_or(used_bits).alias("used"),
            F.zeroifnull(F.bit_or(F.when(used_bits.isNull(), bit_mask(value)))).alias(
                "known"
            ),
        )
        .withColumn("unknown", used_bits.bitwiseAND(F.bitwise_not("known")))
        .filter(
            F.when(
                F.col("column") == 0, F.col("uses") > F.bit_count(used_bits)
            ).otherwise(F.col("unknown") != 0)
        )
        .select(
            F.lit(key_cols)[F.col("column")].alias("column_name"),
            F.explode(decode_bitmap(F.col("block"), F.col("unknown"))).alias("value"),
        )
    )


def find_orphans(
    staged_df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Find non-null foreign keys with no parent row. `parents` maps each foreign key column to its parent table."""
    joined_df, conditions = mark_orphans(
        with_foreign_keys(staged_df), table.key, parents
    )
    findings = [
        finding_when(is_orphan, column_name=name, missing_value=F.col(name))
        for name, is_orphan in conditions.items()
    ]
    return explode_findings(joined_df, _row_identity_columns(table), findings)


def _row_identity_columns(table: Table) -> list[Column]:
    return [F.lit(table.name).alias("table_name"), F.col(table.key).alias("key_value")]


def _build_conversion_rules(
    table: Table, time_parser: Parser = parse_time
) -> list[tuple[str, str, Column]]:
    rules = []
    for name, sql_type in CONVERSIONS.get(table, {}).items():
        value = (
            F.nullif(F.col(name), F.lit(""))
            if name in OPTIONAL_COLUMNS
            else F.col(name)
        )
        if sql_type == "date":
            rule, converted = "bad_date", parse_date(value)
        elif sql_type == "timestamp_ntz":
            rule, converted = "bad_time", time_parser(value)
        else:
            rule = "overflow"
            converted = value.try_cast(sql_type)
        rules.append((name, rule, value.isNotNull() & converted.isNull()))
    return rules
