"""Repartitioning based on row count."""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def repartition_by_row_count(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition by key, scaling the partition count with `row_count`, an upper bound on the number of rows.

    Adaptive query execution sizes tasks by compressed input and never exceeds the session's partition count.
    A task that sorts and then aggregates narrow rows needs many times its input size in memory.
    """
    if row_count <= ROWS_PER_TASK:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        parallelism * math.ceil(row_count / ROWS_PER_TASK / parallelism), key
    )
