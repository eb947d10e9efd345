"""Change history (SCD Type 2) for the customer attributes that an upsert overwrites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.banking import status_is, total
from bankmart.operators.frames import union_all

TRACKED_COLUMNS = ("segment", "branch_id", "credit_score", "estimated_salary")


def build_state_history(staged: DataFrame, accepted_lines: DataFrame) -> DataFrame:
    """Union staged rows (as delivery 0) with accepted lines, adding a `step` column that sorts them in that order.

    A key appears at most once per accepted delivery, so the number of rows per key stays small.
    """
    initial_rows = staged.withColumns(
        {"delivery_no": F.lit(0), "is_delivered": F.lit(False)}
    )
    updates = accepted_lines.withColumn("is_delivered", F.lit(True))
    return union_all([initial_rows, updates]).withColumn(
        "step", F.struct("is_delivered", "delivery_no")
    )


def customer_history(
    staged: DataFrame,
    accepted_lines: DataFrame,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Return one row per customer version: a range of deliveries over which the tracked columns did not change."""
    customer_window = Window.partitionBy("customer_id").orderBy("step")
    tracked_values = F.struct(*tracked_columns)
    return (
        build_state_history(staged, accepted_lines)
        .withColumn(
            "opens_version",
            ~tracked_values.eqNullSafe(F.lag(tracked_values).over(customer_window)),
        )
        .filter("opens_version")
        .select(
            "customer_id",
            F.row_number().over(customer_window).alias("version_no"),
            *tracked_columns,
            F.col("delivery_no").alias("from_delivery"),
            F.lead("delivery_no").over(customer_window).alias("to_delivery"),
        )
        .withColumn("is_current", F.col("to_delivery").isNull())
    )


def segment_totals_as_delivered(
    staged: DataFrame, accepted_lines: DataFrame, history: DataFrame
) -> DataFrame:
    """Aggregate successful transactions by the customer's segment at first delivery and their current segment.

    Each transaction uses its latest values but is attributed to the delivery in which it first appeared.
    """
    tx_fields = F.struct(
        "customer_id",
        "amount",
        status_is(F.col("status"), "SUCCESS").alias("is_success"),
    )
    delivered = accepted_lines.groupBy("transaction_id").agg(
        F.min("delivery_no").alias("first_delivery"),
        F.max_by(tx_fields, "delivery_no").alias("delivered"),
    )
    customer_totals = (
        staged.select("transaction_id", tx_fields.alias("staged"))
        .join(delivered, "transaction_id", "full")
        .select(
            F.when(F.col("staged").isNull(), F.col("first_delivery"))
            .otherwise(0)
            .alias("arrived_in"),
            F.coalesce("delivered", "staged").alias("final"),
        )
        .filter("final.is_success")
        .groupBy(F.col("final.customer_id").alias("customer_id"), "arrived_in")
        .agg(F.count("*").alias("tx_count"), total("final.amount").alias("tx_value"))
    )

    current_segments = history.filter("is_current").selectExpr(
        "customer_id", "segment AS segment_now"
    )
    versions = history.withColumnsRenamed(
        {"customer_id": "version_of", "segment": "segment_then"}
    )
    as_of_condition = F.expr(
        "version_of = customer_id AND from_delivery <= arrived_in AND (to_delivery IS NULL OR to_delivery > arrived_in)"
    )
    return (
        customer_totals.join(current_segments, "customer_id", "left")
        .join(versions, as_of_condition, "left")
        .groupBy("segment_then", "segment_now")
        .agg(F.sum("tx_count").alias("tx_count"), total("tx_value").alias("tx_value"))
    )
