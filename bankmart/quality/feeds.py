"""Data quality checks on archived deliveries that run independently of the merge."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.parsing import (
    is_number,
    parse_date,
    parse_number,
    nullify_missing_values,
)
from bankmart.operators.frames import finding_when, explode_findings
from bankmart.schemas import Table
from bankmart.sources.archive import deduplicate_lines
from bankmart.warehouse.deliveries import ArchivedFeed
from bankmart.warehouse.history import build_state_history


def find_cast_errors(archive: DataFrame, table: Table) -> DataFrame:
    """Find delivered numeric values that are `malformed` or `out_of_range` for their staging type."""
    source_types = dict(archive.dtypes)
    findings = [
        finding_when(
            nullify_missing_values(name).isNotNull()
            & parse_number(F.col(name), sql_type).isNull(),
            column_name=name,
            raw_value=F.col(name),
            reason=F.when(is_number(F.col(name), sql_type), "out_of_range").otherwise(
                "malformed"
            ),
        )
        for name, sql_type in table.columns.items()
        if source_types[name] != sql_type
    ]
    # Errors are rare, so deduplicating the findings is cheaper than deduplicating the archive.
    return explode_findings(archive, ["line_id"], findings).distinct()


def delivery_audit(feed: ArchivedFeed, staged: DataFrame) -> DataFrame:
    """Report each delivery's acceptance status and its counts of rows read, inserted, updated and unchanged."""
    key = feed.table.key
    accepted_lines = feed.accepted_lines()
    current_row = F.struct(*feed.table.columns)
    previous_row = F.col("earlier_row")
    change_counts = (
        build_state_history(
            staged.join(feed.delivered_keys(), key, "left_semi"), accepted_lines
        )
        .withColumn(
            "earlier_row",
            F.lag(current_row).over(Window.partitionBy(key).orderBy("step")),
        )
        .filter("is_delivered")
        .groupBy("delivery_no")
        .agg(
            F.count_if(previous_row.isNull()).alias("inserted"),
            F.count_if(previous_row != current_row).alias("updated"),
            F.count_if(previous_row == current_row).alias("unchanged"),
        )
    )
    return (
        feed.verdicts.select("delivery_no", "rows_read", "accepted")
        .join(change_counts, "delivery_no", "left")
        .fillna(0)
    )


def summarize_arrival_lag(
    transaction_archive: DataFrame, late_after_days: int = 7
) -> DataFrame:
    """Summarize the lag in days between transaction booking and arrival for each delivery.

    The exact median is computed from a histogram with one row per lag value, regardless of delivery size.
    """
    lag, line_count = F.col("lag"), F.col("lines")
    lag_days = F.datediff(
        F.col("received_at").cast("date"), parse_date(F.col("transaction_date"))
    )
    dated_count = F.sum(F.when(lag.isNotNull(), line_count))
    delivery_window = Window.partitionBy("delivery_no")
    return (
        deduplicate_lines(transaction_archive)
        .groupBy("delivery_no", lag_days.alias("lag"))
        .agg(F.count("*").alias("lines"))
        .withColumn(
            "covers_half",
            2 * dated_count.over(delivery_window.orderBy(lag))
            >= dated_count.over(delivery_window),
        )
        .groupBy("delivery_no")
        .agg(
            F.sum(line_count).alias("line_count"),
            F.sum(F.when(lag.isNull(), line_count).otherwise(0)).alias("undated_count"),
            F.sum(F.when(lag > late_after_days, line_count).otherwise(0)).alias(
                "late_count"
            ),
            F.min(F.when(F.col("covers_half"), lag)).alias("median_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )
