"""Merge a feed's CSV deliveries into its staging table.

The result is the same as applying the deliveries sequentially, but they are validated together and
committed in one atomic write. A log next to the table records every delivery and lets the next run
resume where this one ended.

Each file is read only once, into an archive of its raw lines. Validation and loading both read from the
archive, as do the audit and history jobs. Archived lines count as committed once their receipt is in the log.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, field, replace
from datetime import datetime
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from bankmart.operators.frames import create_local_df, union_all
from bankmart.operators.keyed import dedupe_by_key, apply_partial_updates
from bankmart.schemas import ARCHIVE_BY_TABLE, FEEDS, Table
from bankmart.sources import csv_feeds
from bankmart.sources.csv_feeds import MALFORMED, NO_HEADER, RAGGED, Delivery, Header
from bankmart.sources.scratch import Scratch, scratch_path, temporary_scratch
from bankmart.sources.store import TableStore
from bankmart.warehouse.deliveries import validate_deliveries, cast_lines

log = logging.getLogger(__name__)

# A longer backlog is applied in several writes, which keeps each query plan small.
DELIVERIES_PER_WRITE = 64

_FAULT_DESCRIPTIONS = {
    RAGGED: "records that do not match the header",
    "invalid_numbers": "lines with an invalid number",
    "null_keys": "lines without a key",
    "repeated_keys": "keys on several lines",
}


@dataclass(frozen=True)
class Receipt:
    """The ingestion result for one delivery. If its header is invalid, none of its rows are read.

    Deliveries are numbered in discovery order, and a modified delivery counts as new. `is_settled` is false
    while the delivery is waiting to be applied or reapplied.
    """

    delivery_no: int
    delivery: str
    fingerprint: str
    received_at: datetime
    rows_read: int = 0
    reasons: list[str] = field(default_factory=list)
    is_settled: bool = False

    @property
    def accepted(self) -> bool:
        return not self.reasons


def delivery_log_table(feed: str) -> Table:
    """Return the definition of the table that stores a feed's receipts."""
    metadata_columns = {
        "delivery_no": "int",
        "delivery": "string",
        "fingerprint": "string",
        "received_at": "timestamp_ntz",
    }
    result_columns = {
        "rows_read": "bigint",
        "reasons": "array<string>",
        "is_settled": "boolean",
    }
    return Table(f"{FEEDS[feed].name}_deliveries", metadata_columns | result_columns)


def delivery_archive_table(feed: str) -> Table:
    """Return the definition of the table that stores every physical line of a feed, accepted or rejected."""
    columns = {
        "row": "bigint",
        "delivery_no": "int",
        "file": "string",
        "split": "bigint",
        "text": "string",
    }
    return Table(f"{FEEDS[feed].name}_archive", columns)


def ingest_feed(
    store: TableStore, feed_dir: str, feed: str, *, reapply: bool = False
) -> list[Receipt]:
    """Apply a feed's pending deliveries and return the receipts for all of its deliveries in `feed_dir`.

    Processing starts at the first new or modified delivery and includes all later ones, so a late-arriving
    delivery cannot overwrite a newer one. With `reapply`, all deliveries are reprocessed.
    """
    store.create(FEEDS[feed])
    discovered = csv_feeds.find_deliveries(store.spark, feed_dir, feed)
    deliveries = {
        (delivery.name, delivery.fingerprint): delivery for delivery in discovered
    }
    receipts = {
        (receipt.delivery, receipt.fingerprint): receipt
        for receipt in _read_receipts(store, feed)
    }

    processed = list(
        takewhile(
            lambda key: not reapply and key in receipts and receipts[key].is_settled,
            deliveries,
        )
    )
    pending = list(deliveries)[len(processed) :]
    receipts |= {
        key: replace(receipts[key], is_settled=False)
        for key in pending
        if key in receipts
    }
    for start in range(0, len(pending), DELIVERIES_PER_WRITE):
        batch = pending[start : start + DELIVERIES_PER_WRITE]
        if new_keys := [key for key in batch if key not in receipts]:
            receipts.update(
                zip(
                    new_keys,
                    _archive(store, feed, [deliveries[key] for key in new_keys]),
                )
            )
        with temporary_scratch(store.spark) as scratch:
            receipts.update(
                zip(
                    batch,
                    _apply_deliveries(
                        store, feed, [receipts[key] for key in batch], scratch
                    ),
                )
            )
        store.replace(
            delivery_log_table(feed),
            _receipts_to_df(store, feed, list(receipts.values())),
        )
        for key in batch:
            _log_receipt(receipts[key])
    return [receipts[key] for key in deliveries]


def read_archived_lines(store: TableStore, feed: str) -> DataFrame:
    """Read a feed's archived records in the line archive schema: typed IDs, and raw strings for other fields.

    If an accepted delivery omits a column, the value is forward-filled from the key's previous state. A line that
    is ragged, malformed or has an invalid ID gets a null key, so that downstream jobs also reject its delivery.
    """
    table = FEEDS[feed]
    archive_table = ARCHIVE_BY_TABLE[FEEDS[feed]]
    receipts = _read_receipts(store, feed)
    headers, fields = _read_fields(
        store,
        feed,
        receipts,
        Scratch(store.spark, scratch_path(store.spark, "records")),
    )
    if fields is None:
        return store.read_or_empty(archive_table)
    accepted = {
        receipt.delivery_no: headers[receipt.delivery_no]
        for receipt in receipts
        if receipt.accepted
    }
    is_valid = ~F.col(RAGGED) & ~F.col(MALFORMED) & F.col("invalid_columns").isNull()
    return archive_table.conform(
        cast_lines(
            _fill_missing_columns(fields, table, store.read_seed(table), accepted),
            archive_table,
        )
        .withColumns(
            {"line_id": F.col("row"), table.key: F.when(is_valid, F.col(table.key))}
        )
        .join(
            _receipts_to_df(store, feed, receipts).select("delivery_no", "received_at"),
            "delivery_no",
        )
    )


def _archive(
    store: TableStore, feed: str, deliveries: Sequence[Delivery]
) -> list[Receipt]:
    """Assign numbers to new deliveries and append their lines to the archive."""
    archive = delivery_archive_table(feed)
    row_offset = 0
    if last_number := store.last_batch(archive) or 0:
        # Row numbers increase monotonically, so the last write holds the maximum unless it was empty.
        key_scans = (
            store.written_keys(archive, since)
            for since in (store.version(archive) - 1, 0)
        )
        row_offset = next(
            filter(
                None, (keys.selectExpr("max(row) + 1").first()[0] for keys in key_scans)
            ),
            0,
        )
    by_number = dict(enumerate(deliveries, last_number + 1))
    lines = csv_feeds.read_lines(
        store.spark, {number: delivery.path for number, delivery in by_number.items()}
    )
    store.append(
        archive,
        lines.withColumn("row", F.col("row") + row_offset),
        batch_id=max(by_number),
    )
    return [
        Receipt(number, delivery.name, delivery.fingerprint, datetime.now())
        for number, delivery in by_number.items()
    ]


def _apply_deliveries(
    store: TableStore, feed: str, receipts: Sequence[Receipt], scratch: Scratch
) -> list[Receipt]:
    """Validate archived deliveries, upsert the valid ones in the given order, and return the updated receipts."""
    table, rows_read = FEEDS[feed], {}
    headers, fields = _read_fields(store, feed, receipts, scratch)
    reasons = {
        number: [header.fault] if header.fault else []
        for number, header in headers.items()
    }
    if fields is not None:
        fields = fields.drop("row", "split").withColumn(
            "file", F.expr(f"if({MALFORMED}, file, NULL)")
        )
        with store.draft(table, cast_lines(fields, table), "delivery_no") as (
            lines,
            commit_partition,
        ):
            for result in validate_deliveries(
                lines, table.key, [RAGGED, MALFORMED]
            ).collect():
                rows_read[result.delivery_no] = result.rows_read
                reasons[result.delivery_no] = _rejection_reasons(result, lines)
            accepted = {
                number: headers[number]
                for number in headers
                if number in rows_read and not reasons[number]
            }
            if [len(header.names) for header in accepted.values()] == [
                len(table.columns)
            ]:
                commit_partition(*accepted, is_whole_table=False)
            elif accepted:
                store.upsert(table, _build_upsert_rows(store, table, lines, accepted))
    return [
        replace(
            receipt,
            rows_read=rows_read.get(number, 0),
            reasons=reasons[number],
            is_settled=True,
        )
        for number, receipt in zip(headers, receipts)
    ]


def _rejection_reasons(result: Row, lines: DataFrame) -> list[str]:
    if not result[MALFORMED]:
        return [
            f"{message}: {result[check]}"
            for check, message in _FAULT_DESCRIPTIONS.items()
            if result[check]
        ]
    # Malformed quoting corrupts the parsed fields, so the other error counts would be misleading.
    (file,) = (
        lines.filter(f"{MALFORMED} AND delivery_no = {result.delivery_no}")
        .agg(F.min("file"))
        .first()
    )
    return [f"malformed quoting in {file.rpartition('/')[2]}"]


def _read_fields(
    store: TableStore, feed: str, receipts: Sequence[Receipt], scratch: Scratch
) -> tuple[dict[int, Header], DataFrame | None]:
    """Return the archived headers in receipt order, and the parsed fields of deliveries with a valid header, if any."""
    delivery_numbers = [receipt.delivery_no for receipt in receipts]
    lines = store.read_or_empty(delivery_archive_table(feed)).filter(
        F.col("delivery_no").isin(delivery_numbers)
    )
    raw_headers, records = csv_feeds.read_records(lines, scratch)
    headers = {
        number: _validate_header(raw_headers.get(number, NO_HEADER), FEEDS[feed])
        for number in delivery_numbers
    }

    deliveries_by_columns = defaultdict(list)
    for number, header in headers.items():
        if not header.fault:
            deliveries_by_columns[header.names].append(number)
    scans = [
        csv_feeds.parse_fields(
            records.filter(F.col("delivery_no").isin(numbers)), columns
        )
        for columns, numbers in deliveries_by_columns.items()
    ]
    return headers, union_all(scans) if scans else None


def _validate_header(header: Header, table: Table) -> Header:
    if not header.fault and table.key not in header.names:
        return Header(fault=f"the header lacks {table.key}")
    if unknown_columns := [name for name in header.names if name not in table.columns]:
        return Header(fault=f"unknown columns: {', '.join(unknown_columns)}")
    return header


def _build_upsert_rows(
    store: TableStore, table: Table, lines: DataFrame, accepted: Mapping[int, Header]
) -> DataFrame:
    """Build one complete row per delivered key. Staging is read only if a delivery omits columns."""
    columns = [
        name for name in table.columns if _apply_orders_with_column(name, accepted)
    ]
    lines = lines.filter(F.col("delivery_no").isin(*accepted)).selectExpr(
        *columns, f"{_apply_order_sql(accepted)} AS turn"
    )
    if all(len(header.names) == len(table.columns) for header in accepted.values()):
        return dedupe_by_key(lines, table.key, ["turn"])
    is_supplied = {
        name: F.col("turn").isin(_apply_orders_with_column(name, accepted))
        for name in columns
        if name != table.key
    }
    return apply_partial_updates(
        store.read(table), lines, table.key, "turn", is_supplied
    )


def _fill_missing_columns(
    fields: DataFrame, table: Table, staged: DataFrame, accepted: Mapping[int, Header]
) -> DataFrame:
    """Add omitted columns, forward-filled per key for accepted deliveries and null otherwise."""
    null_columns = {
        name: F.lit(None).cast("string")
        for name in table.columns
        if name not in fields.columns
    }
    lines = fields.withColumns(
        null_columns
        | {
            "turn": F.expr(_apply_order_sql(accepted)),
            "key": F.col(table.key).try_cast("bigint"),
        }
    )
    if not (
        fill_columns := [
            name
            for name in table.columns
            if len(_apply_orders_with_column(name, accepted)) < len(accepted)
        ]
    ):
        return lines

    def forward_fill(name: str) -> Column:
        supplied_value = F.when(
            F.col("turn").isin(0, *_apply_orders_with_column(name, accepted)),
            F.struct(name),
        )
        return F.last(supplied_value, ignorenulls=True).over(
            Window.partitionBy("key").orderBy("turn")
        )[name]

    updates = lines.filter("turn > 0")
    initial_rows = staged.selectExpr(
        f"{table.key} AS key",
        "0 AS turn",
        *(f"string({name}) AS {name}" for name in fill_columns),
    )
    states = union_all([updates, initial_rows.join(updates, "key", "left_semi")])
    filled = states.withColumns(
        {name: forward_fill(name) for name in fill_columns}
    ).filter("turn > 0")
    return filled.unionByName(lines.filter("turn = 0"))


def _apply_order_sql(accepted: Mapping[int, Header]) -> str:
    """Return a SQL expression for the 1-based apply order of a line's delivery, or 0 if it was rejected."""
    return f"find_in_set(string(delivery_no), '{','.join(map(str, accepted))}')"


def _apply_orders_with_column(column: str, accepted: Mapping[int, Header]) -> list[int]:
    return [
        apply_order
        for apply_order, header in enumerate(accepted.values(), 1)
        if column in header.names
    ]


def _read_receipts(store: TableStore, feed: str) -> list[Receipt]:
    rows = (
        store.read(delivery_log_table(feed)).collect()
        if store.exists(delivery_log_table(feed))
        else []
    )
    return [Receipt(*row) for row in sorted(rows)]


def _receipts_to_df(
    store: TableStore, feed: str, receipts: Sequence[Receipt]
) -> DataFrame:
    return create_local_df(
        store.spark, map(astuple, receipts), delivery_log_table(feed)
    )


def _log_receipt(receipt: Receipt) -> None:
    if receipt.accepted:
        log.info("accepted %s: %d rows read", receipt.delivery, receipt.rows_read)
    else:
        log.warning(
            "refused %s: %d rows read; %s",
            receipt.delivery,
            receipt.rows_read,
            "; ".join(receipt.reasons),
        )
