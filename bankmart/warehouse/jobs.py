"""Jobs that maintain individual tables.

Each job reads the bank's tables from `data_dir`. Jobs that write output use `output_dir`, which defaults
to a new scratch directory, and return the written data as read back from storage.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart import schemas
from bankmart.bank import REPORTING_DATE, Bank
from bankmart.operators.keyed import dedupe_by_key
from bankmart.schemas import FEEDS, Table
from bankmart.session import run_concurrently
from bankmart.sources.archive import deduplicate_lines
from bankmart.sources.csv_feeds import read_feed, write_feed
from bankmart.sources.scratch import materialize, scratch_path
from bankmart.sources.store import open_store
from bankmart.warehouse import calendar, history, incremental, transforms
from bankmart.warehouse.deliveries import ArchivedFeed
from bankmart.warehouse.ingest import ingest_feed
from bankmart.warehouse.load import load_unchecked, preview_quarantine
from bankmart.warehouse.restore import restore_feeds

CUSTOMER_HISTORY = Table(
    "customer_history",
    {
        "customer_id": "bigint",
        "version_no": "int",
        **{
            name: schemas.STG_CUSTOMERS.columns[name]
            for name in history.TRACKED_COLUMNS
        },
        "from_delivery": "int",
        "to_delivery": "int",
        "is_current": "boolean",
    },
    key_width=2,
)


def ingest_branches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest branch CSV deliveries into staging. An invalid file is rejected entirely."""
    return _ingest_archived(spark, data_dir, output_dir, "branches")


def ingest_channels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest channel CSV deliveries into staging. An invalid file is rejected entirely."""
    return _ingest_archived(spark, data_dir, output_dir, "channels")


def ingest_dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest calendar CSV deliveries into staging. An invalid file is rejected entirely."""
    return _ingest_archived(spark, data_dir, output_dir, "dim_date")


def ingest_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected customers from all valid deliveries into staging."""
    return _ingest_archived(spark, data_dir, output_dir, "customers")


def ingest_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected accounts from all valid deliveries into staging."""
    return _ingest_archived(spark, data_dir, output_dir, "accounts")


def ingest_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected transactions from all valid deliveries into staging."""
    return _ingest_archived(spark, data_dir, output_dir, "transactions")


def ingest_fraud_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected fraud labels from all valid deliveries into staging."""
    return _ingest_archived(spark, data_dir, output_dir, "fraud_labels")


def load_dim_branches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Load the branch dimension from all staged branches, adding years in business."""
    return _load(spark, data_dir, output_dir, schemas.DIM_BRANCHES, as_of)


def load_dim_channels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the channel dimension from all staged channels, with a normalized category and a digital flag."""
    return _load(spark, data_dir, output_dir, schemas.DIM_CHANNELS)


def load_dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the date dimension from the staged calendar, adding business days and month labels."""
    return _load(spark, data_dir, output_dir, schemas.DIM_DATE)


def load_dim_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Load the customer dimension from all staged customers, adding age, credit score band and salary band."""
    return _load(spark, data_dir, output_dir, schemas.DIM_CUSTOMERS, as_of)


def load_dim_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Load the account dimension from all staged accounts, adding a closed flag, age and tenure band."""
    return _load(spark, data_dir, output_dir, schemas.DIM_ACCOUNTS, as_of)


def load_fact_transaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the fact table from all staged transactions, adding fraud labels, date key, hour and amount band."""
    return _load(spark, data_dir, output_dir, schemas.FACT)


def quarantine_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a warehouse run would quarantine by table and reason, including cascades to child tables."""
    return preview_quarantine(Bank(spark, data_dir).read)


def fact_incremental_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge delivered transactions and labels into the fact table and return the inserted or updated rows."""
    bank = Bank(spark, data_dir)
    store = open_store(spark, output_dir)
    transactions, labels = map(
        bank.before_deliveries, (schemas.STG_TRANSACTIONS, schemas.STG_LABELS)
    )
    new_transactions, new_labels, _ = run_concurrently(
        spark,
        [
            lambda: materialize(_archived_feed(bank, "transactions").latest_rows()),
            lambda: materialize(_archived_feed(bank, "fraud_labels").latest_rows()),
            lambda: store.seed(
                schemas.FACT, transforms.fact_transaction(transactions, labels)
            ),
        ],
    )
    return incremental.merge_into_fact(
        store, transactions, labels, new_transactions, new_labels
    )


def daily_totals_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily totals that must be restated once the delivered transactions are merged."""
    bank = Bank(spark, data_dir)
    new_rows = _archived_feed(bank, "transactions").latest_rows()
    return incremental.restated_daily_totals(
        bank.before_deliveries(schemas.STG_TRANSACTIONS), materialize(new_rows)
    )


def dedupe_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw line for each transaction, so that a feed with duplicate keys can be reloaded."""
    table = schemas.STG_TRANSACTIONS
    lines = deduplicate_lines(Bank(spark, data_dir).archive("transactions"))
    versions = lines.select(*table.columns, "line_id", "delivery_no")
    return dedupe_by_key(
        versions, table.key, ["delivery_no", "line_id"], count_as="version_count"
    )


def calendar_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The calendar days missing over the span of account openings, also written as `dim_date.csv`."""
    bank = Bank(spark, data_dir)
    missing_days = materialize(
        calendar.build_missing_days(bank.accounts, bank.read(schemas.STG_DATES))
    )
    write_feed(
        missing_days, f"{output_dir or scratch_path(spark, 'feeds')}/dim_date.csv"
    )
    return missing_days


def customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each customer's segment, branch, credit score and salary across deliveries."""
    return open_store(spark, output_dir).replace(
        CUSTOMER_HISTORY, _customer_versions(Bank(spark, data_dir))
    )


def segment_totals_as_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate successful transactions by the customer's segment at first delivery and their current segment."""
    bank = Bank(spark, data_dir)
    lines, versions = run_concurrently(
        spark,
        [
            lambda: _archived_feed(bank, "transactions").accepted_lines(),
            lambda: materialize(_customer_versions(bank)),
        ],
    )
    return history.segment_totals_as_delivered(
        bank.before_deliveries(schemas.STG_TRANSACTIONS), lines, versions
    )


def feed_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The customer dimension exported as `customers.csv`, as a receiver of that feed reads it."""
    path = f"{output_dir or scratch_path(spark, 'feeds')}/customers.csv"
    write_feed(
        Bank(spark, data_dir).customers.select(*schemas.STG_CUSTOMERS.columns), path
    )
    return read_feed(spark, path).withColumn(
        "customer_id", F.col("customer_id").cast("bigint")
    )


def _ingest_archived(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: str
) -> DataFrame:
    store = open_store(spark, output_dir)
    ingest_feed(store, restore_feeds(Bank(spark, data_dir), store, feed), feed)
    return store.read(FEEDS[feed])


def _load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table: Table,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    return load_unchecked(
        open_store(spark, output_dir), table, Bank(spark, data_dir).read, as_of
    )


def _archived_feed(bank: Bank, feed: str) -> ArchivedFeed:
    return ArchivedFeed(bank.archive(feed), FEEDS[feed])


def _customer_versions(bank: Bank) -> DataFrame:
    lines = _archived_feed(bank, "customers").accepted_lines()
    return history.customer_history(
        bank.before_deliveries(schemas.STG_CUSTOMERS), lines
    )
