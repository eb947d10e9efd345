"""Many-to-one lookup joins with salting for skewed join keys."""

import math
import re
from collections.abc import Mapping
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.sources.files import FileSystem

Key = str | tuple[str, ...]

# Maximum number of hot keys to salt. Milder skew is left to adaptive query execution.
MAX_HOT_KEYS = 100

# Salt buckets are kept well below the average task size because several may hash to the same task.
SALTS_PER_TASK = 16

_SALT = "_salt"


def join_lookups(
    df: DataFrame, lookups: Mapping[Key, DataFrame], how: str = "inner", *, row_id: str
) -> DataFrame:
    """Join `df` to each lookup table on that table's key, using an inner, left or left semi join.

    Tables small enough to broadcast are joined directly. For the rest, one extra scan of `df` detects
    hot keys. Rows with a hot key are salted by `row_id` into a number of buckets proportional to the
    key's frequency, and the matching lookup row is replicated for each salt value.
    """
    lookups_by_key = {
        (key,) if isinstance(key, str) else key: table for key, table in lookups.items()
    }
    salt_counts = _compute_salt_counts(
        df, [key for key, table in lookups_by_key.items() if not fits_broadcast(table)]
    )
    for key, table in lookups_by_key.items():
        if key in salt_counts:
            salted_df = df.withColumn(
                _SALT, F.pmod(F.xxhash64(row_id), salt_counts[key]).cast("int")
            )
            # Hashes depend on the data type, so cast the join key to get the same hash on both sides.
            cast_df = table.withColumns(
                {name: F.col(name).try_cast(df.schema[name].dataType) for name in key}
            )
            replicated_df = cast_df.withColumn(
                _SALT, F.explode(F.sequence(F.lit(0), salt_counts[key] - 1))
            )
            df = salted_df.join(replicated_df, [*key, _SALT], how).drop(_SALT)
        else:
            df = df.join(table, list(key), how)
    return df


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether the table is file-backed and its total file size is within the broadcast threshold."""
    spark = table.sparkSession
    files = table.inputFiles()
    threshold = broadcast_limit(spark)
    sizes = (FileSystem(spark, path).size(path) for path in map(unquote, files))
    return bool(files) and all(total <= threshold for total in accumulate(sizes))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes, or a negative value if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _compute_salt_counts(
    df: DataFrame, keys: list[tuple[str, ...]]
) -> dict[tuple[str, ...], Column]:
    """Map each skewed join key to an expression giving the number of salt buckets for a row's key value."""
    if not keys:
        return {}
    hash_exprs = [f"xxhash64(`{'`, `'.join(key)}`)" for key in keys]
    top_k_exprs = (
        f"approx_top_k({hash_expr}, {MAX_HOT_KEYS}, {10 * MAX_HOT_KEYS})"
        for hash_expr in hash_exprs
    )
    row_count, *top_k_results = df.selectExpr("count(*)", *top_k_exprs).first()
    rows_per_task = row_count / int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_salt = math.ceil(rows_per_task / SALTS_PER_TASK)

    salt_counts = {}
    for key, hash_expr, top_k in zip(keys, hash_exprs, top_k_results):
        entries = [
            f"{value}L, {math.ceil(count / rows_per_salt)}"
            for value, count in top_k
            if count > rows_per_salt
        ]
        if entries:
            salt_counts[key] = F.expr(
                f"coalesce(map({', '.join(entries)})[{hash_expr}], 1)"
            )
    return salt_counts
