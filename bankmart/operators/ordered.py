"""Skew-resistant window operations over groups of any size.

A window partitioned by account sends all rows of a high-volume account to one task. These operators instead
range-partition the data into roughly equal partitions, as a global sort does, compute within each partition
and then exchange one or two rows per partition to handle the boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bankmart.sources.scratch import materialize

RANGE_ID = "_slice"


def range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `RANGE_ID`, the index of each row's range in the sort order, and repartition by it.

    Spark samples the boundaries once per plan, so a retried task assigns the same range ids. Two uses of the
    result may get different boundaries: use it once, or materialize it.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        RANGE_ID, F.spark_partition_id()
    )
    return partitioned_df.repartitionById(num_partitions, RANGE_ID)


def filter_consecutive_pairs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], condition: Column
) -> DataFrame:
    """Filter rows by a condition on the current row and `previous`, the preceding row in its group.

    `order_by` must be unique within a group. The result includes the `previous` struct.
    """
    sort_cols = [*keys, *order_by]
    row_struct = F.struct(*df.columns)
    previous = F.col("previous")
    same_group = F.struct(*keys) == F.struct(
        *(previous[key].alias(key) for key in keys)
    )
    is_match = previous.isNotNull() & same_group & condition

    range_window = Window.partitionBy(RANGE_ID).orderBy(*sort_cols)
    # The first and last rows of all ranges share one small window partition, so each first row gets its predecessor.
    boundary_window = Window.partitionBy(
        F.when(~F.col("_at_seam"), F.col(RANGE_ID))
    ).orderBy(*sort_cols)
    return (
        range_partition(df, sort_cols)
        .withColumns(
            {
                "previous": F.lag(row_struct).over(range_window),
                "_next": F.lead(RANGE_ID).over(range_window),
            }
        )
        .withColumn("_at_seam", previous.isNull() | F.col("_next").isNull())
        .filter(F.col("_at_seam") | is_match)
        .withColumn(
            "previous", F.coalesce(previous, F.lag(row_struct).over(boundary_window))
        )
        .filter(is_match)
        .select(*df.columns, "previous")
    )


def trailing_sum(
    column: Column | str, window: WindowSpec, max_lag: int, min_lag: int
) -> Column:
    """Sum over the range from `max_lag` to `min_lag` units before the current row, or return 0 if it is empty.

    Spark recomputes a sliding frame for every row. Subtracting two running sums takes constant
    time per row instead, and is exact for integers and decimals.
    """

    def running_sum(lag: int) -> Column:
        return F.zeroifnull(
            F.sum(column).over(window.rangeBetween(Window.unboundedPreceding, -lag))
        )

    return running_sum(min_lag) - running_sum(max_lag + 1)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *value_cols: str
) -> DataFrame:
    """Add `<col>_before`, the sum over preceding rows in the group, and `<col>_total`, the group total.

    The value columns must not contain nulls. Ties in `order_by` are broken arbitrarily.
    """
    # Wrapping the keys in a struct makes the join null-safe. The constant supports an empty key list.
    keyed_df = df.withColumn("_group", F.struct(F.lit(0).alias("_any"), *keys))

    def sum_before(name: str, window: WindowSpec) -> Column:
        return F.zeroifnull(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    range_window = Window.partitionBy(RANGE_ID, "_group").orderBy(*order_by)
    partial_sums_df = materialize(
        range_partition(keyed_df, ["_group", *order_by]).withColumns(
            {f"{name}_before": sum_before(name, range_window) for name in value_cols}
        )
    )
    group_window = Window.partitionBy("_group")
    offsets_df = (
        partial_sums_df.groupBy(RANGE_ID, "_group")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            RANGE_ID,
            "_group",
            *(
                sum_before(name, group_window.orderBy(RANGE_ID)).alias(
                    f"_{name}_offset"
                )
                for name in value_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in value_cols
            ),
        )
    )
    return partial_sums_df.join(offsets_df, [RANGE_ID, "_group"]).select(
        *df.columns,
        *(
            (F.col(f"{name}_before") + F.col(f"_{name}_offset")).alias(f"{name}_before")
            for name in value_cols
        ),
        *(f"{name}_total" for name in value_cols),
    )


def rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct non-null value, with the value's exact rank in the group.

    `occurrences` counts rows with that value, `smaller` rows with a lower value and `group_size` all non-null rows.
    """
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("occurrences"))
    )
    return with_running_totals(
        counts_df, keys, [value_col], "occurrences"
    ).withColumnsRenamed(
        {"occurrences_before": "smaller", "occurrences_total": "group_size"}
    )


def compute_median_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's exact `lower_middle` and `upper_middle` values, which are equal for an odd count."""
    twice_cumulative_count = 2 * (F.col("smaller") + F.col("occurrences"))
    return (
        rank_values(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.min(
                F.when(twice_cumulative_count >= F.col("group_size"), F.col(value_col))
            ).alias("lower_middle"),
            F.min(
                F.when(twice_cumulative_count > F.col("group_size"), F.col(value_col))
            ).alias("upper_middle"),
        )
    )
