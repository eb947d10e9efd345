"""Key-based upsert, filtering and deduplication."""

import heapq
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.functions.bitmaps import bit_mask
from bankmart.operators.lookup import broadcast_limit

KeyFilter = Callable[[DataFrame], DataFrame]

_HISTOGRAM_BITS = 12

# A Bloom filter is capped at 2 ** 20 64-bit words, regardless of the number of keys.
_FILTER_WORD_BITS = 20


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert the batch into the target by key. Nulls overwrite existing values, and no rows are deleted.

    Columns missing from the batch keep their target value, or are null for a new key.
    """
    keys = list(keys)
    if extra_cols := [name for name in batch.columns if name not in target.columns]:
        raise ValueError(
            f"the batch has columns that the target lacks: {', '.join(extra_cols)}"
        )
    if missing_cols := [name for name in target.columns if name not in batch.columns]:
        batch = batch.join(target.select(*keys, *missing_cols), keys, "left")
    return (
        target.join(batch, keys, "left_anti").unionByName(batch).select(*target.columns)
    )


def find_covering_ranges(
    df: DataFrame, column: Column | str, max_ranges: int = 32
) -> list[tuple[int, int]]:
    """Return up to `max_ranges` inclusive ranges that cover an integer column, excluding the widest gaps.

    Scans the input twice and collects only a bounded-size histogram to the driver.
    """
    values_df = df.select(column).toDF("value").dropna()
    min_value, max_value = values_df.agg(F.min("value"), F.max("value")).first()
    if min_value is None:
        return []
    bin_bits = max(0, (max_value - min_value).bit_length() - _HISTOGRAM_BITS)
    bins = (
        values_df.groupBy(F.shiftright("value", bin_bits))
        .agg(F.min("value"), F.max("value"))
        .collect()
    )
    _, starts, ends = zip(*sorted(bins))
    gaps = [
        (start - end, end, start)
        for end, start in zip(ends, starts[1:])
        if start - end > 1
    ]
    bounds = sorted(
        bound
        for _, *gap_bounds in heapq.nlargest(max_ranges - 1, gaps)
        for bound in gap_bounds
    )
    return list(zip([min_value, *bounds[1::2]], [*bounds[::2], max_value]))


def build_key_filter(keys_df: DataFrame, key: str) -> KeyFilter:
    """Build a filter that keeps rows whose key is in `keys_df`, which is read repeatedly and should be materialized.

    Key range predicates are pushed down to the scan. When data is clustered by key, as it is when ids
    increase over time, the rest of a long Parquet history is neither read nor shuffled.
    """
    predicates = (
        f"(`{key}` >= {low} AND `{key}` <= {high})"
        for low, high in find_covering_ranges(keys_df, key)
    )
    is_in_range = " OR ".join(predicates) or "false"
    return lambda df: df.filter(is_in_range).join(keys_df, key, "left_semi")


def build_bloom_key_filter(keys_df: DataFrame, key: str) -> KeyFilter:
    """Build a filter like `build_key_filter` for keys that may be scattered across a much larger table.

    If the keys are too large to broadcast, a Bloom filter drops most non-matching rows before the shuffle.
    """
    exact_filter = build_key_filter(keys_df, key)
    if not _needs_bloom_filter(keys_df.select(key)):
        return exact_filter
    return lambda df: exact_filter(
        _apply_bloom_filter(
            df, keys_df, F.xxhash64(F.col(key).cast("bigint")), "left_semi"
        )
    )


def anti_join_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is not in `keys_df`. Both inputs should be materialized and have matching key types.

    If the keys are too large to broadcast, `df` is scanned twice and only possible matches are shuffled.
    """
    keys = list(keys)
    if not _needs_bloom_filter(keys_df):
        return df.join(keys_df, keys, "left_anti")
    misses_df, hits_df = (
        _apply_bloom_filter(df, keys_df, F.xxhash64(*keys), how)
        for how in ("left_anti", "left_semi")
    )
    return misses_df.unionByName(hits_df.join(keys_df, keys, "left_anti"))


def dedupe_by_key(
    df: DataFrame, key: str, order_by: Sequence[str] = (), count_as: str | None = None
) -> DataFrame:
    """Keep one row per non-null key: the last by `order_by`, or an arbitrary row if no order is given.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    `count_as` names an optional column holding the key's row count before deduplication.
    """
    row_struct = F.struct(*df.columns)
    selected_row = (
        F.max_by(row_struct, F.struct(*order_by)) if order_by else F.first(row_struct)
    )
    grouped_df = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(selected_row.alias("_survivor"), F.count("*").alias("_count"))
    )
    columns = [key if name == key else f"_survivor.`{name}`" for name in df.columns]
    return grouped_df.select(
        *columns, *([F.col("_count").alias(count_as)] if count_as else [])
    )


def apply_partial_updates(
    target: DataFrame,
    updates_df: DataFrame,
    key: str,
    order_by: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Apply partial updates in order and return the full rows for the updated keys only.

    `conditions` maps each column to a predicate selecting the updates that set it. A column takes its value,
    even if null, from the latest such update, and otherwise from the target.
    """
    latest_exprs = [
        F.max(F.when(is_supplied, F.struct(order_by, name))).alias(f"_new_{name}")
        for name, is_supplied in conditions.items()
    ]
    latest_df = (
        updates_df.groupBy(key).agg(*latest_exprs)
        if conditions
        else updates_df.select(key).distinct()
    )
    new_values = {name: F.col(f"_new_{name}") for name in conditions}
    merged_cols = {
        name: F.when(new.isNotNull(), new[name]).otherwise(F.col(name))
        for name, new in new_values.items()
    }
    return (
        latest_df.join(target, key, "left")
        .withColumns(merged_cols)
        .select(*target.columns)
    )


def find_changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the new or changed rows of `after`, with `change_type` set to 'insert' or 'update'."""
    row_struct = F.struct(*after.columns)
    old_row = F.col("_old")
    return (
        after.join(before.select(key, row_struct.alias("_old")), key, "left")
        .filter(~row_struct.eqNullSafe(old_row))
        .select(
            *after.columns,
            F.when(old_row.isNull(), "insert").otherwise("update").alias("change_type"),
        )
    )


def _needs_bloom_filter(df: DataFrame) -> bool:
    """Check whether auto-broadcast is enabled but Spark's size estimate for `df` exceeds the threshold."""
    return (
        0
        < broadcast_limit(df.sparkSession)
        < df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )


def _apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_hash: Column, how: str
) -> DataFrame:
    """Semi or anti join to a broadcast Bloom filter of `keys_df`. False positives can occur; false negatives cannot."""
    word_idx = F.shiftrightunsigned(key_hash, 64 - _FILTER_WORD_BITS)
    mask1, mask2, mask3 = (
        bit_mask(F.shiftright(key_hash, shift)) for shift in (0, 6, 12)
    )
    mask = mask1.bitwiseOR(mask2).bitwiseOR(mask3)
    bloom_df = keys_df.groupBy(word_idx.alias("_word")).agg(
        F.bitwise_not(F.bit_or(mask)).alias("_unset")
    )
    return df.join(
        F.broadcast(bloom_df),
        (word_idx == F.col("_word")) & (mask.bitwiseAND(F.col("_unset")) == 0),
        how,
    )
