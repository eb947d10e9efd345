"""Small helpers for combining and reshaping DataFrames."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.schemas import Table


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], table: Table
) -> DataFrame:
    """Create a single-partition DataFrame from a few metadata rows, passed as JSON to avoid starting a Python task."""
    rows_json = json.dumps([dict(zip(table.columns, row)) for row in rows], default=str)
    return spark.tvf.inline(
        F.from_json(F.lit(rows_json), f"array<struct<{table.ddl}>>")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join in which null join keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def finding_when(condition: Column, **fields: Column | str) -> Column:
    """Return a struct of the given columns or literals when the condition is true, otherwise null."""
    return F.when(
        condition,
        F.struct(*(F.lit(value).alias(name) for name, value in fields.items())),
    )


def explode_findings(
    df: DataFrame, keep_cols: Sequence[Column | str], findings: Sequence[Column]
) -> DataFrame:
    """Return one row per non-null `finding_when` result, with `keep_cols` first. All are evaluated in one scan."""
    exploded = df.select(*keep_cols, F.explode(F.array(*findings)).alias("_finding"))
    return (
        exploded.filter(F.col("_finding").isNotNull())
        .select("*", "_finding.*")
        .drop("_finding")
    )
