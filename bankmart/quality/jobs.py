"""Job entry points that run data quality checks on the bank's tables in `data_dir`."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart import schemas
from bankmart.bank import Bank
from bankmart.operators.frames import union_all
from bankmart.operators.lookup import join_lookups
from bankmart.quality import constraints, duplicates, feeds, ledger, mastering, profile
from bankmart.schemas import FEEDS, LINE_ARCHIVES, PARENTS, STAGING_BY_TABLE
from bankmart.session import run_concurrently
from bankmart.sources.archive import deduplicate_lines
from bankmart.sources.store import open_store
from bankmart.warehouse.deliveries import ArchivedFeed


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the null and duplicate keys that cause a delivery to be rejected."""
    bank = Bank(spark, data_dir)

    def check_keys(feed: str) -> DataFrame:
        return constraints.find_key_violations(
            deduplicate_lines(bank.archive(feed)), FEEDS[feed].key, ("delivery_no",)
        )

    return _check_each_archive(spark, check_keys)


def find_feed_cast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered values that cannot be cast to their numeric staging type, with the reason for each."""
    bank = Bank(spark, data_dir)
    return _check_each_archive(
        spark, lambda feed: feeds.find_cast_errors(bank.archive(feed), FEEDS[feed])
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's acceptance status and its counts of inserted, updated and unchanged staging rows."""
    bank = Bank(spark, data_dir)

    def audit_feed(feed: str) -> DataFrame:
        return feeds.delivery_audit(
            ArchivedFeed(bank.archive(feed), FEEDS[feed]),
            bank.before_deliveries(FEEDS[feed]),
        )

    return _check_each_archive(spark, audit_feed)


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between booking and arrival for each transaction delivery."""
    return feeds.summarize_arrival_lag(Bank(spark, data_dir).archive("transactions"))


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged foreign keys with no matching parent row in staging."""
    bank = Bank(spark, data_dir)
    return union_all(
        constraints.find_orphans(
            bank.read(STAGING_BY_TABLE[table]),
            STAGING_BY_TABLE[table],
            {parent.key: bank.read(STAGING_BY_TABLE[parent]) for parent in parents},
        )
        for table, parents in PARENTS.items()
        if parents
    )


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that do not fit the warehouse column types."""
    bank = Bank(spark, data_dir)
    return union_all(
        constraints.domain_violations(bank.read(table), table)
        for table in schemas.STAGING_TABLES
    )


def business_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged business codes and numbers that differ from the values derived from their row ids."""
    bank = Bank(spark, data_dir)
    tables = (schemas.STG_CUSTOMERS, schemas.STG_ACCOUNTS, schemas.STG_TRANSACTIONS)
    return union_all(
        ledger.find_code_mismatches(bank.read(table), table) for table in tables
    )


def balance_arithmetic_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose closing balance does not equal the opening balance plus the signed amount."""
    return ledger.find_balance_arithmetic_errors(Bank(spark, data_dir).transactions)


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balance gaps between an account's consecutive postings, which suggest missing postings."""
    return ledger.balance_continuity_breaks(Bank(spark, data_dir).transactions)


def transaction_account_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that conflict with their account's owner, branch, open date or close date."""
    bank = Bank(spark, data_dir)
    return ledger.find_account_conflicts(bank.transactions, bank.accounts)


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that duplicate a previous one within a minute."""
    return duplicates.duplicate_postings(Bank(spark, data_dir).transactions)


def duplicate_customer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer pairs with the same birth date and identical or similar names."""
    return duplicates.find_duplicate_customers(Bank(spark, data_dir).customers)


def customer_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge probable duplicate customers and return every customer id with its master record."""
    bank = Bank(spark, data_dir)
    store = open_store(spark, output_dir)
    master_map = store.replace(
        mastering.MASTER_MAP, mastering.build_master_map(bank.customers)
    )
    master_records = store.replace(
        mastering.MASTERS,
        mastering.build_master_records(bank.customers, bank.accounts, master_map),
    )
    resolved_customers = join_lookups(
        master_map, {"master_id": master_records}, row_id="customer_id"
    )
    return resolved_customers.select("customer_id", *mastering.MASTERS.columns)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null count, maximum length and approximate distinct count per column of the large staging tables."""
    bank = Bank(spark, data_dir)
    return union_all(
        profile.profile_columns(bank.read(FEEDS[feed])).select(
            F.lit(FEEDS[feed].name).alias("table_name"), "*"
        )
        for feed in LINE_ARCHIVES
    )


def _check_each_archive(
    spark: SparkSession, check: Callable[[str], DataFrame]
) -> DataFrame:
    """Run `check` on each line archive and union the findings, adding the archive name as `feed`."""
    findings = run_concurrently(spark, (partial(check, feed) for feed in LINE_ARCHIVES))
    return union_all(
        df.select(F.lit(archive.name).alias("feed"), "*")
        for archive, df in zip(LINE_ARCHIVES.values(), findings)
    )
