"""Replay stored tables through a streaming query, for example to backfill it."""

import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bankmart.functions.draws import DeterministicRandom
from bankmart.schemas import Table
from bankmart.session import run_concurrently
from bankmart.sources.files import FileSystem
from bankmart.sources.writing import unsorted_writes
from bankmart.streaming.runner import watch_folder

DEFAULT_BATCHES = 3


def replay(
    inputs: Mapping[Table, DataFrame],
    start: Callable[..., StreamingQuery],
    root: str,
    batches: int = DEFAULT_BATCHES,
) -> None:
    """Replay all input rows, in arbitrary order, through the query that `start` builds from the input streams.

    Rows are split into batches. For each batch the query resumes from its checkpoint, processes the available
    data and stops, as in a scheduled run. Batches are persisted under `root`, so a second call does not
    resend any rows.
    """
    spark = next(iter(inputs.values())).sparkSession
    fs = FileSystem(spark, root)

    def write_batches(table: Table) -> str:
        """Split the table into batches and return their directory. Reuse a completed write; ignore partial ones."""
        fs.make_folder(f"{root}/arrived/{table.name}")
        if success_markers := fs.matching(f"{root}/due/{table.name}", "*/_SUCCESS"):
            return success_markers[0].removesuffix("/_SUCCESS")
        path = f"{root}/due/{table.name}/{uuid.uuid4().hex}"
        batch_column = DeterministicRandom(F.col(table.key), seed=0).integer(
            table.name, 1, batches
        )
        writer = inputs[table].withColumn("batch", batch_column).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path, partitionBy="batch")
        return path

    with unsorted_writes(spark):
        paths = run_concurrently(
            spark, (partial(write_batches, table) for table in inputs)
        )
    streams = [
        watch_folder(spark, f"{root}/arrived/{table.name}", table) for table in inputs
    ]
    for batch in range(1, batches + 1):
        for table, path in zip(inputs, paths):
            if fs.exists(pending_path := f"{path}/batch={batch}"):
                fs.move(pending_path, f"{root}/arrived/{table.name}/{batch}")
        start(*streams).awaitTermination()
