"""Publish the star schema as plain Parquet, for tools that do not use this library.

    publication-0000000001/dim_accounts/part-*.parquet
    publication-0000000001/...
    publication-0000000001/_SUCCESS

The `_SUCCESS` marker is created last, atomically. The current publication is the highest-numbered one with a
marker, so all six tables change together and an interrupted publication has no effect. Earlier publications are
kept for active readers; removing them is left to a retention policy.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.banking import total
from bankmart.functions.bitmaps import bit_mask, block_index
from bankmart.operators.frames import union_all
from bankmart.schemas import MONEY, STAR_TABLES, Table
from bankmart.session import run_concurrently
from bankmart.sources.files import FileSystem, literal_path
from bankmart.sources.store import TableStore
from bankmart.sources.writing import compressed_writer
from bankmart.warehouse.progress import last_run


def publish(spark: SparkSession, warehouse_dir: str, destination: str) -> str:
    """Publish a snapshot of the six tables as of the last completed run, and return the publication directory.

    Writes from in-progress or interrupted runs are excluded, which preserves referential integrity.
    """
    store = TableStore(spark, warehouse_dir)
    fs = FileSystem(spark, destination)
    if not (checkpoints := last_run(store)):
        raise FileNotFoundError(f"no run has finished in {warehouse_dir}")
    numbers = (
        int(path.rpartition("-")[2])
        for path in fs.matching(destination, "publication-" + "[0-9]" * 10)
    )
    publication_dir = f"{destination}/publication-{max(numbers, default=0) + 1:010d}"

    def write_table(table: Table) -> None:
        compressed_writer(store.read(table, checkpoints[table.name].version)).parquet(
            f"{publication_dir}/{table.name}"
        )

    run_concurrently(spark, (partial(write_table, table) for table in STAR_TABLES))
    fs.make_marker(f"{publication_dir}/_SUCCESS")
    return publication_dir


def current_publication(spark: SparkSession, destination: str) -> str:
    """Return the directory of the latest complete publication."""
    markers = FileSystem(spark, destination).matching(
        destination, "publication-*/_SUCCESS"
    )
    if not markers:
        raise FileNotFoundError(f"nothing is published in {destination}")
    return max(markers).removesuffix("/_SUCCESS")


def publication_totals(spark: SparkSession, publication_dir: str) -> DataFrame:
    """Compute control totals for each published table, reading it as plain Parquet like an external tool would."""

    def compute_totals(table: Table) -> DataFrame:
        df = spark.read.parquet(literal_path(f"{publication_dir}/{table.name}"))
        null_count_sql = " + ".join(f"int(`{name}` IS NULL)" for name in df.columns)
        key = F.col(table.key)
        metrics = {
            "row_count": F.count("*"),
            "distinct_keys": F.bit_count(F.bit_or(bit_mask(key))),
            "key_sum": F.sum(key.cast("decimal(38,0)")),
            "null_count": F.sum(F.expr(null_count_sql)),
        }
        block_totals = df.groupBy(block_index(key)).agg(
            *(metric.alias(name) for name, metric in metrics.items()),
            total(
                "amount" if "amount" in df.columns else F.lit(None).cast(MONEY)
            ).alias("amount_sum"),
        )
        return block_totals.agg(
            F.lit(table.name).alias("table_name"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in metrics),
            total("amount_sum").alias("amount_sum"),
        )

    return union_all(map(compute_totals, STAR_TABLES))
