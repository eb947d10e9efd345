"""Restore archived deliveries to a feed directory for re-ingestion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.sources.csv_feeds import write_feed


def deduplicate_lines(archive: DataFrame) -> DataFrame:
    """Deduplicate by `line_id`, since the archive may contain exact duplicates."""
    return archive.dropDuplicates(["line_id"])


def restore_lines(archive: DataFrame, feed_dir: str, feed: str) -> None:
    """Write each delivery in a line archive as a directory of CSV files."""
    lines = deduplicate_lines(archive).drop("line_id", "received_at")
    # Rebalancing keeps a small delivery in one file and spreads a large one over many tasks.
    write_feed(
        lines.hint("rebalance", "delivery_no"),
        f"{feed_dir}/{feed}",
        delivery_column="delivery_no",
    )


def restore_files(archive: DataFrame, feed_dir: str, feed: str) -> None:
    """Write a feed's archived files, named so they are ingested in order of delivery number, then original path."""
    file_no = F.row_number().over(
        Window.partitionBy("delivery_no").orderBy("file_path")
    )
    (
        archive.filter(F.col("feed") == feed)
        .select(
            "content", F.concat_ws("_", "delivery_no", file_no).alias("delivery_no")
        )
        .write.partitionBy("delivery_no")
        .text(f"{feed_dir}/{feed}")
    )
