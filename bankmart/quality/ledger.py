"""Consistency checks across postings and accounts that cannot be expressed as table constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart import schemas
from bankmart.functions import banking
from bankmart.functions.banking import has_account_and_time, is_successful
from bankmart.functions.parsing import parse_date
from bankmart.operators.frames import finding_when, explode_findings
from bankmart.operators.lookup import join_lookups
from bankmart.operators.ordered import filter_consecutive_pairs
from bankmart.schemas import Table


def find_balance_arithmetic_errors(transactions: DataFrame) -> DataFrame:
    """Find postings of any status whose closing balance is null or inconsistent with their amount."""
    expected_balance = banking.balance_after(
        F.col("balance_before"), F.col("amount"), F.col("transaction_type")
    )
    return (
        transactions.dropna(subset=["balance_before", "amount"])
        .select(
            "transaction_id",
            "account_id",
            "balance_after",
            expected_balance.alias("expected_balance"),
        )
        .withColumn("difference", F.col("balance_after") - F.col("expected_balance"))
        .filter(~F.col("difference").eqNullSafe(0))
    )


def balance_continuity_breaks(transactions: DataFrame) -> DataFrame:
    """Find successful postings whose opening balance differs from the account's previous closing balance."""
    postings = transactions.filter(is_successful() & has_account_and_time()).select(
        "account_id",
        "transaction_at",
        "transaction_id",
        "balance_before",
        "balance_after",
    )
    gap = F.col("balance_before") - F.col("previous.balance_after")
    return filter_consecutive_pairs(
        postings, ["account_id"], ["transaction_at", "transaction_id"], gap != 0
    ).select(
        "transaction_id",
        "account_id",
        F.col("previous.transaction_id").alias("previous_transaction_id"),
        gap.alias("gap"),
    )


def find_account_conflicts(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find postings that differ from their account's owner or branch, or fall outside its open and close dates."""
    account_lookup = accounts.selectExpr(
        "account_id",
        "customer_id AS owner_id",
        "branch_id AS home_branch_id",
        "open_date",
        "close_date",
    )
    findings = [
        finding_when(F.col("customer_id") != F.col("owner_id"), rule="other_customer"),
        finding_when(
            F.col("branch_id") != F.col("home_branch_id"), rule="other_branch"
        ),
        finding_when(F.col("booking_date") < F.col("open_date"), rule="before_opening"),
        finding_when(F.col("booking_date") > F.col("close_date"), rule="after_closing"),
    ]
    postings = join_lookups(
        transactions, {"account_id": account_lookup}, row_id="transaction_id"
    )
    conflicts = explode_findings(postings, ["transaction_id", "account_id"], findings)
    return conflicts.select("transaction_id", "rule", "account_id")


def find_code_mismatches(staged: DataFrame, table: Table) -> DataFrame:
    """Find staged customer, account or transaction codes that differ from the codes derived from their ids."""
    key = F.col(table.key)
    expected_codes = {
        schemas.STG_CUSTOMERS: {"customer_code": banking.customer_code(key)},
        schemas.STG_ACCOUNTS: {"account_no": banking.account_no(key)},
        schemas.STG_TRANSACTIONS: {
            "transaction_code": banking.transaction_code(key),
            "reference_no": banking.reference_no(key, F.col("booking_date")),
        },
    }[table]
    if table is schemas.STG_TRANSACTIONS:
        staged = staged.withColumn(
            "booking_date", parse_date(F.col("transaction_date"))
        )
    findings = [
        finding_when(
            expected.isNotNull() & ~F.col(name).eqNullSafe(expected),
            column_name=name,
            found_code=F.col(name),
            expected_code=expected,
        )
        for name, expected in expected_codes.items()
    ]
    id_columns = [F.lit(table.name).alias("table_name"), key.alias("key_value")]
    return explode_findings(staged.filter(key >= 0), id_columns, findings)
