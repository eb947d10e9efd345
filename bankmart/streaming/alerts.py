"""Fraud alerts from the streams of staged transactions and fraud labels.

A label may arrive any time after its transaction, so a stream-stream join would keep every transaction
in state indefinitely. Both sides are stored in Parquet tables instead, where an unmatched row costs a few
bytes and no memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bankmart.functions.banking import is_suspicious
from bankmart.operators.frames import union_all
from bankmart.operators.keyed import build_key_filter
from bankmart.reports.core import with_names
from bankmart.schemas import FACT, Table
from bankmart.session import run_concurrently
from bankmart.sources.scratch import Scratch
from bankmart.sources.store import TableStore
from bankmart.streaming.runner import start_stream
from bankmart.warehouse.transforms import cast_labels, cast_transactions


def _alert_table(name: str, *columns: str) -> Table:
    return Table(
        name,
        {column: FACT.columns.get(column, "string") for column in (FACT.key, *columns)},
    )


SEEN_POSTINGS = _alert_table(
    "live_alert_postings",
    "transaction_code",
    "customer_id",
    "channel_id",
    "amount",
    "status",
)
SEEN_LABELS = _alert_table("live_alert_verdicts", "fraud_type", "fraud_score")
FRAUD_ALERTS = _alert_table(
    "live_fraud_alerts",
    "transaction_code",
    "full_name",
    "channel_name",
    "amount",
    "status",
    "fraud_type",
    "fraud_score",
)


def raise_fraud_alerts(
    store: TableStore,
    transactions: DataFrame,
    labels: DataFrame,
    *,
    customers: DataFrame,
    channels: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append to `FRAUD_ALERTS` once both a transaction and a matching suspicious label have arrived.

    Alerts are enriched with customer and channel names, and are emitted only if both lookups match.
    """
    events = union_all(
        [
            SEEN_POSTINGS.conform(cast_transactions(transactions)).withColumn(
                "is_verdict", F.lit(False)
            ),
            SEEN_LABELS.conform(cast_labels(labels).filter(is_suspicious())).withColumn(
                "is_verdict", F.lit(True)
            ),
        ]
    )

    def process_batch(batch: DataFrame, batch_id: int, scratch: Scratch) -> None:
        postings = SEEN_POSTINGS.conform(batch.filter("NOT is_verdict"))
        new_labels, _ = run_concurrently(
            store.spark,
            [
                lambda: scratch.materialize(
                    SEEN_LABELS.conform(batch.filter("is_verdict"))
                ),
                lambda: store.append(SEEN_POSTINGS, postings, batch_id),
            ],
        )
        new_label_matches = build_key_filter(new_labels, FACT.key)(
            store.read(SEEN_POSTINGS)
        ).join(new_labels, FACT.key)
        stored_labels = build_key_filter(postings, FACT.key)(
            store.read_or_empty(SEEN_LABELS)
        )
        stored_label_matches = postings.join(stored_labels, FACT.key)
        alerts = with_names(
            new_label_matches.unionByName(stored_label_matches), customers, channels
        )
        # Write labels last so that a retry after a partial failure does not match them as both new and stored.
        store.append(FRAUD_ALERTS, alerts, batch_id)
        store.append(SEEN_LABELS, new_labels, batch_id)

    return start_stream(events, store, FRAUD_ALERTS, process_batch, every)
