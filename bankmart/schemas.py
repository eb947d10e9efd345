"""Table definitions for staging, the star schema and the delivery archive."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

MONEY = "decimal(15,2)"
MONEY_TOTAL = "decimal(25,2)"

# Columns of the large tables whose values are mostly unique.
HIGH_CARDINALITY_COLUMNS = {
    "transaction_id",
    "transaction_code",
    "transaction_at",
    "reference_no",
    "amount",
    "balance_before",
    "balance_after",
    "row",
    "text",
}


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, columns and SQL types. The first `key_width` columns form its primary key."""

    name: str
    columns: Mapping[str, str]
    key_width: int = 1
    partition_by: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def keys(self) -> list[str]:
        return list(self.columns)[: self.key_width]

    @property
    def key(self) -> str:
        """The primary key column. Only valid for tables with a single-column key."""
        (key,) = self.keys
        return key

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the declared columns in order and cast them to their types. An invalid cast raises an error.

        A column may be missing only if `defaults` has a SQL expression for it. `extra_columns` are appended unchanged.
        """
        expressions = {**self.defaults, **{name: f"`{name}`" for name in df.columns}}
        if missing := self.columns.keys() - expressions.keys():
            raise ValueError(f"rows for {self.name} lack {', '.join(sorted(missing))}")
        casts = (
            f"CAST({expressions[name]} AS {sql_type}) AS `{name}`"
            for name, sql_type in self.columns.items()
        )
        return df.selectExpr(*casts, *extra_columns)


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


# IDs and numbers are typed in staging. Dates and booleans remain strings until the warehouse load.
STG_BRANCHES = Table(
    "stg_branches",
    {
        "branch_id": "bigint",
        **_string_columns(
            "branch_code", "branch_name", "city", "province", "region", "branch_type"
        ),
        **_string_columns("open_date", "is_active"),
    },
)
STG_CHANNELS = Table(
    "stg_channels",
    {
        "channel_id": "bigint",
        **_string_columns(
            "channel_code",
            "channel_name",
            "channel_category",
            "is_digital",
            "description",
        ),
    },
)
STG_DATES = Table(
    "stg_dim_date",
    {
        "date_id": "bigint",
        "full_date": "string",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "week_of_year": "int",
        "day_of_month": "int",
        "day_of_week": "int",
        **_string_columns("day_name", "is_weekend", "is_holiday"),
    },
)
STG_CUSTOMERS = Table(
    "stg_customers",
    {
        "customer_id": "bigint",
        **_string_columns(
            "customer_code", "full_name", "gender", "birth_date", "email", "phone"
        ),
        **_string_columns(
            "segment", "job_segment", "city", "province", "registration_date"
        ),
        "branch_id": "bigint",
        "is_active": "string",
        "credit_score": "int",
        "estimated_salary": "decimal(20,4)",
    },
)
STG_ACCOUNTS = Table(
    "stg_accounts",
    {
        "account_id": "bigint",
        **_string_columns("account_no", "account_type", "product_name", "currency"),
        **_string_columns("open_date", "close_date", "status"),
        "interest_rate": "decimal(10,4)",
        "customer_id": "bigint",
        "branch_id": "bigint",
    },
)
STG_TRANSACTIONS = Table(
    "stg_transactions",
    {
        "transaction_id": "bigint",
        "transaction_code": "string",
        "account_id": "bigint",
        "customer_id": "bigint",
        "branch_id": "bigint",
        "channel_id": "bigint",
        **_string_columns("transaction_date", "transaction_at", "transaction_type"),
        "amount": MONEY,
        "balance_before": MONEY,
        "balance_after": MONEY,
        **_string_columns("status", "reference_no"),
    },
)
STG_LABELS = Table(
    "stg_fraud_labels",
    {
        "transaction_id": "bigint",
        **_string_columns("transaction_code", "is_fraud", "fraud_type"),
        "fraud_score": "decimal(6,4)",
        "flagged_at": "string",
    },
)

# Maps each CSV feed to its staging table.
FEEDS = {
    "branches": STG_BRANCHES,
    "channels": STG_CHANNELS,
    "dim_date": STG_DATES,
    "customers": STG_CUSTOMERS,
    "accounts": STG_ACCOUNTS,
    "transactions": STG_TRANSACTIONS,
    "fraud_labels": STG_LABELS,
}

# Dimensions preserve the staging column order, override some types and append derived columns.
DIM_BRANCHES = Table(
    "dim_branches",
    {
        **STG_BRANCHES.columns,
        "open_date": "date",
        "is_active": "boolean",
        "branch_age_years": "smallint",
    },
)
DIM_CHANNELS = Table("dim_channels", {**STG_CHANNELS.columns, "is_digital": "boolean"})
DIM_DATE = Table(
    "dim_date",
    {
        **STG_DATES.columns,
        "full_date": "date",
        "is_weekend": "boolean",
        "is_holiday": "boolean",
        "is_business_day": "boolean",
        "month_year_label": "string",
    },
)
DIM_CUSTOMERS = Table(
    "dim_customers",
    {
        **STG_CUSTOMERS.columns,
        "birth_date": "date",
        "registration_date": "date",
        "is_active": "boolean",
        "estimated_salary": MONEY,
        "age": "smallint",
        **_string_columns("credit_score_segment", "salary_segment"),
    },
)
DIM_ACCOUNTS = Table(
    "dim_accounts",
    {
        **STG_ACCOUNTS.columns,
        "open_date": "date",
        "close_date": "date",
        "interest_rate": "decimal(5,2)",
        "is_closed": "boolean",
        "account_age_years": "smallint",
        "tenure_segment": "string",
    },
)
FACT = Table(
    "fact_transaction",
    {
        "transaction_id": "bigint",
        "transaction_code": "string",
        "account_id": "bigint",
        "customer_id": "bigint",
        "branch_id": "bigint",
        "channel_id": "bigint",
        "date_id": "bigint",
        "transaction_at": "timestamp_ntz",
        "transaction_type": "string",
        "amount": MONEY,
        "balance_before": MONEY,
        "balance_after": MONEY,
        **_string_columns("status", "reference_no"),
        "is_fraud": "boolean",
        "fraud_type": "string",
        "fraud_score": "decimal(6,4)",
        "transaction_hour": "smallint",
        "is_weekend_transaction": "boolean",
        "amount_segment": "string",
        "is_success": "boolean",
    },
    defaults={"is_fraud": "false"},
)

# Maps each warehouse table to its primary staging source, in dependency order (parents first).
STAGING_BY_TABLE = {
    DIM_BRANCHES: STG_BRANCHES,
    DIM_CHANNELS: STG_CHANNELS,
    DIM_DATE: STG_DATES,
    DIM_CUSTOMERS: STG_CUSTOMERS,
    DIM_ACCOUNTS: STG_ACCOUNTS,
    FACT: STG_TRANSACTIONS,
}

# Maps each warehouse table to all of its staging sources.
SOURCES = {table: (staging,) for table, staging in STAGING_BY_TABLE.items()} | {
    FACT: (STG_TRANSACTIONS, STG_LABELS)
}

# The eight foreign keys. Each is nullable and has the same name as its parent table's primary key.
PARENTS = {
    DIM_BRANCHES: (),
    DIM_CHANNELS: (),
    DIM_DATE: (),
    DIM_CUSTOMERS: (DIM_BRANCHES,),
    DIM_ACCOUNTS: (DIM_CUSTOMERS, DIM_BRANCHES),
    FACT: (DIM_ACCOUNTS, DIM_CUSTOMERS, DIM_BRANCHES, DIM_CHANNELS, DIM_DATE),
}

STAGING_TABLES = tuple(FEEDS.values())
STAR_TABLES = tuple(STAGING_BY_TABLE)
ALL_TABLES = STAGING_TABLES + STAR_TABLES


def _line_archive_table(feed: str) -> Table:
    metadata_columns = {
        "line_id": "bigint",
        "delivery_no": "int",
        "received_at": "timestamp_ntz",
    }
    feed_columns = {
        name: "bigint" if name.endswith("_id") else "string"
        for name in FEEDS[feed].columns
    }
    return Table(f"feed_{feed}", metadata_columns | feed_columns)


# Jobs read past deliveries as one row per line. Exports store large feeds that way and the rest as whole files.
ARCHIVE_BY_TABLE = {table: _line_archive_table(feed) for feed, table in FEEDS.items()}
LINE_ARCHIVES = {
    feed: ARCHIVE_BY_TABLE[FEEDS[feed]]
    for feed in ("customers", "accounts", "transactions", "fraud_labels")
}
FILE_ARCHIVE = Table(
    "feed_lookup_files",
    {
        **_string_columns("file_path", "feed"),
        "delivery_no": "int",
        "received_at": "timestamp_ntz",
        "content": "string",
    },
)
