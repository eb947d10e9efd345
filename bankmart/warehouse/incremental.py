"""Incrementally apply new, late-arriving and corrected rows to the fact table and its totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.banking import is_successful, sum_or_zero
from bankmart.operators.frames import union_all
from bankmart.operators.keyed import find_changed_rows, build_key_filter, upsert
from bankmart.schemas import FACT
from bankmart.sources.scratch import materialize
from bankmart.sources.store import TableStore
from bankmart.warehouse.transforms import fact_transaction, cast_transactions


def merge_into_fact(
    store: TableStore,
    staged_transactions: DataFrame,
    staged_labels: DataFrame,
    new_transactions: DataFrame,
    new_labels: DataFrame,
) -> DataFrame:
    """Rebuild the fact rows affected by new staging rows, then upsert and return those that changed.

    The staging tables may or may not contain the new rows yet. They supply the other side of the join:
    the transaction for a late-arriving label, or a label that arrived before its transaction. Constraints are
    not checked here; an incremental `run_warehouse` does that.
    """
    key = FACT.key
    key_filter = build_key_filter(
        new_transactions.select(key).union(new_labels.select(key)), key
    )
    rebuilt = fact_transaction(
        upsert(key_filter(staged_transactions), new_transactions, [key]),
        upsert(key_filter(staged_labels), new_labels, [key]),
    )
    changes = materialize(find_changed_rows(key_filter(store.read(FACT)), rebuilt, key))
    store.upsert(FACT, changes)
    return changes


def restated_daily_totals(staged: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return the booking dates whose successful volume or value changes when `new_rows` are upserted.

    Each row is flagged as counting before the upsert, after it or both, so staging is scanned only once.
    """
    upserted_keys = new_rows.select("transaction_id", F.lit(False).alias("after"))
    existing = (
        staged.join(upserted_keys, "transaction_id", "left")
        .fillna({"after": True})
        .withColumn("before", F.lit(True))
    )
    incoming = new_rows.withColumns({"before": F.lit(False), "after": F.lit(True)})
    return (
        cast_transactions(union_all([existing, incoming]))
        .filter(is_successful() & F.col("booking_date").isNotNull())
        .groupBy(F.col("booking_date").alias("transaction_date"))
        .agg(
            F.count_if("before").alias("volume_before"),
            F.count_if("after").alias("volume_after"),
            sum_or_zero(F.when(F.col("before"), F.col("amount"))).alias("value_before"),
            sum_or_zero(F.when(F.col("after"), F.col("amount"))).alias("value_after"),
        )
        .filter("volume_before != volume_after OR value_before != value_after")
    )
