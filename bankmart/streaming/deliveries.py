"""Tables maintained from the stream of delivered transaction lines.

Unlike batch ingestion, streaming quarantines invalid lines and applies the rest of the delivery. Each
transaction keeps its valid line with the highest delivery and line number, regardless of arrival order.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bankmart.functions.banking import status_is, total
from bankmart.functions.parsing import parse_date
from bankmart.operators.frames import union_all
from bankmart.operators.keyed import dedupe_by_key, build_key_filter
from bankmart.schemas import LINE_ARCHIVES, MONEY, MONEY_TOTAL, STG_TRANSACTIONS, Table
from bankmart.session import run_concurrently
from bankmart.sources.archive import deduplicate_lines
from bankmart.sources.scratch import Scratch
from bankmart.sources.store import TableStore
from bankmart.streaming.runner import start_stream
from bankmart.warehouse.deliveries import cast_lines

DELIVERED_LINES = LINE_ARCHIVES["transactions"]
_VERSION = {"delivery_no": "int", "line_id": "bigint"}

LIVE_TRANSACTIONS = Table("live_transactions", {**STG_TRANSACTIONS.columns, **_VERSION})
QUARANTINED_LINES = Table(
    "live_transactions_quarantine",
    {**DELIVERED_LINES.columns, "reasons": "array<string>"},
)

# Each transaction's current contribution to the daily totals. `counts_on` is null unless it succeeded.
CONTRIBUTIONS = Table(
    "live_contributions",
    {"transaction_id": "bigint", **_VERSION, "counts_on": "date", "amount": MONEY},
)
DAILY_TOTALS = Table(
    "live_daily_totals",
    {
        "transaction_date": "date",
        "tx_volume": "bigint",
        "tx_value": MONEY_TOTAL,
        "amount_count": "bigint",
    },
)


def seed_transactions(store: TableStore, staged: DataFrame) -> None:
    """Seed `LIVE_TRANSACTIONS` from staging if it does not exist. Delivered lines supersede seed rows."""
    store.seed(
        LIVE_TRANSACTIONS, staged.withColumns({name: F.lit(None) for name in _VERSION})
    )


def upsert_transactions(
    store: TableStore, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert into `LIVE_TRANSACTIONS`, routing lines with a null key or invalid number to `QUARANTINED_LINES`."""
    return start_stream(
        lines, store, LIVE_TRANSACTIONS, partial(_upsert_batch, store), every
    )


def track_daily_totals(
    store: TableStore, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `DAILY_TOTALS`. A correction retracts the contribution of the line it replaces."""
    return start_stream(
        lines, store, DAILY_TOTALS, partial(_update_daily_totals, store), every
    )


def _upsert_batch(
    store: TableStore, lines: DataFrame, batch_id: int, scratch: Scratch
) -> None:
    typed_lines = cast_lines(
        lines.withColumn("as_delivered", F.struct("*")), STG_TRANSACTIONS
    )
    updates = _get_latest_updates(store, LIVE_TRANSACTIONS, typed_lines, scratch)
    reasons = F.array(
        F.when(F.col("transaction_id").isNull(), "transaction_id: null_key"),
        F.concat("invalid_columns", F.lit(": invalid_number")),
    )
    bad_lines = typed_lines.filter(~_is_valid_line()).select(
        "as_delivered.*", F.array_compact(reasons).alias("reasons")
    )
    run_concurrently(
        store.spark,
        [
            lambda: store.upsert(LIVE_TRANSACTIONS, updates, batch_id),
            lambda: store.upsert(
                QUARANTINED_LINES, deduplicate_lines(bad_lines), batch_id
            ),
        ],
    )


def _update_daily_totals(
    store: TableStore, lines: DataFrame, batch_id: int, scratch: Scratch
) -> None:
    contribution_date = F.when(
        status_is(F.col("status"), "SUCCESS"), parse_date(F.col("transaction_date"))
    )
    typed_lines = cast_lines(lines, STG_TRANSACTIONS).withColumn(
        "counts_on", contribution_date
    )
    updates = _get_latest_updates(store, CONTRIBUTIONS, typed_lines, scratch)

    def to_delta(contributions: DataFrame, sign: int) -> DataFrame:
        return contributions.filter(F.col("counts_on").isNotNull()).select(
            F.col("counts_on").alias("transaction_date"),
            F.lit(sign).alias("tx_volume"),
            (sign * F.col("amount")).alias("tx_value"),
            F.when(F.col("amount").isNotNull(), sign)
            .otherwise(0)
            .alias("amount_count"),
        )

    totals = (
        union_all(
            [
                store.read_or_empty(DAILY_TOTALS),
                to_delta(updates, +1),
                to_delta(updates.select("stored.*"), -1),
            ]
        )
        .groupBy("transaction_date")
        .agg(
            F.sum("tx_volume").alias("tx_volume"),
            F.when(F.sum("amount_count") > 0, total("tx_value")).alias("tx_value"),
            F.sum("amount_count").alias("amount_count"),
        )
        .filter(F.col("tx_volume") > 0)
    )
    # Write totals first so that a retry after a partial failure still sees the old contributions they depend on.
    store.replace(DAILY_TOTALS, totals, batch_id)
    store.upsert(CONTRIBUTIONS, updates, batch_id)


def _is_valid_line() -> Column:
    return F.col("transaction_id").isNotNull() & F.col("invalid_columns").isNull()


def _get_latest_updates(
    store: TableStore, table: Table, typed_lines: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each key's latest valid line if it is new or supersedes the existing row, attached as `stored`."""
    valid_lines = typed_lines.filter(_is_valid_line()).select(*table.columns)
    latest = scratch.materialize(dedupe_by_key(valid_lines, table.key, list(_VERSION)))
    stored = build_key_filter(latest, table.key)(store.read_or_empty(table))
    stored_version = F.struct(
        *(F.col(f"stored.{name}").alias(name) for name in _VERSION)
    )
    is_newer = F.col("stored.delivery_no").isNull() | (
        F.struct(*_VERSION) > stored_version
    )
    return latest.join(
        stored.select(table.key, F.struct("*").alias("stored")), table.key, "left"
    ).filter(is_newer)
