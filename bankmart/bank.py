"""Read access to the bank's tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart import schemas
from bankmart.functions.dates import date_from_key
from bankmart.schemas import Table
from bankmart.sources.files import FileSystem, literal_path
from bankmart.sources.store import TableStore
from bankmart.warehouse import transforms
from bankmart.warehouse.ingest import read_archived_lines

# End of the current reporting period, and the default as-of date for age, recency and inactivity.
REPORTING_DATE = date(2026, 2, 28)


class Bank:
    """Reader for the tables in a warehouse or export directory.

    A warehouse is written by `run_warehouse`. Its stored star schema is used, so quarantined rows are
    excluded. An export contains one `<table>.parquet` per staging or archive table. Its star schema is
    derived on the fly from all staged rows.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
    ):
        self.spark = spark
        self.as_of = as_of
        self._store = TableStore(spark, data_dir)
        self._files = FileSystem(spark, self._store.root)

    def holds(self, table: Table) -> bool:
        """Return whether the table is stored in the directory rather than derived."""
        return self._files.exists(self._export_path(table)) or self._store.exists(table)

    def read(self, table: Table) -> DataFrame:
        if self._files.exists(self._export_path(table)):
            return self.spark.read.schema(table.ddl).parquet(
                literal_path(self._export_path(table))
            )
        if table in schemas.STAGING_BY_TABLE and not self._store.exists(table):
            return transforms.build_warehouse_table(
                table, self.read(schemas.STAGING_BY_TABLE[table]), self.read, self.as_of
            )
        for feed, staging_table in schemas.FEEDS.items():
            if table is schemas.ARCHIVE_BY_TABLE[staging_table] and self._store.exists(
                staging_table
            ):
                return read_archived_lines(self._store, feed)
        return self._store.read(table)

    def archive(self, feed: str) -> DataFrame:
        """Read a feed's archived records. Exports include archives for the four large feeds only."""
        return self.read(schemas.ARCHIVE_BY_TABLE[schemas.FEEDS[feed]])

    def before_deliveries(self, staging_table: Table) -> DataFrame:
        """Read a staging table's state before the archived deliveries. Exports have not applied them yet."""
        is_warehouse = self._store.exists(staging_table)
        return (self._store.read_seed if is_warehouse else self.read)(staging_table)

    @property
    def branches(self) -> DataFrame:
        return self.read(schemas.DIM_BRANCHES)

    @property
    def channels(self) -> DataFrame:
        return self.read(schemas.DIM_CHANNELS)

    @property
    def dates(self) -> DataFrame:
        return self.read(schemas.DIM_DATE)

    @property
    def customers(self) -> DataFrame:
        return self.read(schemas.DIM_CUSTOMERS)

    @property
    def accounts(self) -> DataFrame:
        return self.read(schemas.DIM_ACCOUNTS)

    @property
    def labels(self) -> DataFrame:
        """All fraud labels with typed columns, including the time each was assigned."""
        return transforms.cast_labels(self.read(schemas.STG_LABELS))

    @property
    def transactions(self) -> DataFrame:
        """The fact table without label columns, which avoids the label join for exports."""
        if self.holds(schemas.FACT):
            return self.fact.drop(*transforms.LABEL_COLUMNS)
        return transforms.cast_transactions(self.read(schemas.STG_TRANSACTIONS))

    @property
    def fact(self) -> DataFrame:
        """The fact table plus `booking_date`, the date encoded by `date_id`."""
        if self.holds(schemas.FACT):
            return self.read(schemas.FACT).withColumn(
                "booking_date", date_from_key(F.col("date_id"))
            )
        return transforms.with_labels(self.transactions, self.read(schemas.STG_LABELS))

    def _export_path(self, table: Table) -> str:
        return f"{self._store.root}/{table.name}.parquet"
