"""Shared Parquet writer configuration."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from bankmart.schemas import HIGH_CARDINALITY_COLUMNS

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# A task that writes to more partitions than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 16

_unsorted_blocks: Counter[SparkSession] = Counter()
_blocks_lock = threading.Lock()


def compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer using zstd level 1, which compresses codes and timestamps far better than Snappy."""
    # Disable dictionary encoding for high-cardinality columns: Parquet would build a dictionary, then discard it.
    options = {
        f"parquet.enable.dictionary#{name}": False
        for name in df.columns
        if name in HIGH_CARDINALITY_COLUMNS
    }
    return df.write.options(**options, compression="zstd").option(
        "parquet.compression.codec.zstd.level", 1
    )


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so tasks keep a file open per partition instead of sorting.

    Contexts may overlap across threads; the last to exit unsets the config. An explicit session value is preserved.
    """
    with _blocks_lock:
        if (
            manages_config := spark in _unsorted_blocks
            or spark.conf.get(OPEN_FILES_SETTING, None) is None
        ):
            spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
            _unsorted_blocks[spark] += 1
    try:
        yield
    finally:
        if manages_config:
            with _blocks_lock:
                _unsorted_blocks[spark] -= 1
                if not _unsorted_blocks[spark]:
                    del _unsorted_blocks[spark]
                    spark.conf.unset(OPEN_FILES_SETTING)
