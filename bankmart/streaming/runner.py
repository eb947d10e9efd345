"""Helpers for starting streaming queries that update stored tables in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bankmart.schemas import Table
from bankmart.sources.files import literal_path
from bankmart.sources.scratch import Scratch, temporary_scratch
from bankmart.sources.store import TableStore


def watch_folder(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Stream Parquet files from `path` and its subdirectories using the table's schema."""
    # By default Spark ignores files that are more than a week older than the newest one.
    reader = spark.readStream.schema(table.ddl).option("maxFileAge", "36500d")
    return reader.parquet(literal_path(path), recursiveFileLookup=True)


def start_stream(
    stream: DataFrame,
    store: TableStore,
    table: Table,
    process_batch: Callable[[DataFrame, int, Scratch], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the query that maintains `table`.

    `every` is a trigger interval such as '1 minute'; without it, the query processes available data and stops.
    The checkpoint is kept in the store because batch IDs are only meaningful alongside the tables that record
    them. The last batch may be replayed after a restart, so `process_batch` must be idempotent.
    """

    def process_with_scratch(batch: DataFrame, batch_id: int) -> None:
        with temporary_scratch(store.spark) as scratch:
            process_batch(batch, batch_id, scratch)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_checkpoints/{table.name}")
        .foreachBatch(process_with_scratch)
        .trigger(**trigger)
        .start()
    )
