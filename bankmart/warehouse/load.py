"""Load warehouse tables: overwrite with or without constraint checks, or append with primary key checks."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.functions.parsing import Parser, parse_iso_time, parse_time
from bankmart.operators.frames import union_all
from bankmart.operators.keyed import build_bloom_key_filter
from bankmart.operators.lookup import broadcast_limit, fits_broadcast
from bankmart.quality import constraints
from bankmart.schemas import (
    DIM_ACCOUNTS,
    DIM_BRANCHES,
    DIM_CUSTOMERS,
    FACT,
    PARENTS,
    STAGING_BY_TABLE,
    STG_LABELS,
    Table,
)
from bankmart.session import run_concurrently
from bankmart.sources.scratch import Scratch, materialize, temporary_scratch
from bankmart.sources.store import TableStore
from bankmart.warehouse.transforms import (
    ReadTable,
    build_warehouse_table,
    cast_transactions,
    with_foreign_keys,
    with_labels,
)

log = logging.getLogger(__name__)


class ConstraintViolation(Exception):
    """Raised when a strict load finds rows that violate a constraint."""


@dataclass(frozen=True)
class LoadSettings:
    """Load options. Ages are computed at `as_of`. `iso_times` also accepts transaction times in other ISO formats."""

    as_of: date
    strict: bool = False
    iso_times: bool = False

    @property
    def read_time(self) -> Parser:
        return parse_iso_time if self.iso_times else parse_time

    def shaping(self, table: Table) -> str:
        """Serialize the settings that affect a table's rows. If they change, the table needs a full reload."""
        if table in (DIM_BRANCHES, DIM_CUSTOMERS, DIM_ACCOUNTS):
            return f"as_of={self.as_of}"
        return f"iso_times={self.iso_times}" if table is FACT else ""


@dataclass(frozen=True)
class AppendOutcome:
    """Append result. `conflicting_keys` already exist in the table; `faulty_keys` are null or duplicated in the batch."""

    rows_offered: int
    conflicting_keys: int
    faulty_keys: int

    @property
    def accepted(self) -> bool:
        return not (self.conflicting_keys or self.faulty_keys)


def quarantine_table(table: Table) -> Table:
    """Return the definition of the table that stores staged rows rejected by a checked load, with the reasons."""
    return Table(
        f"{table.name}_quarantine",
        {**STAGING_BY_TABLE[table].columns, "reasons": "array<string>"},
    )


def conversion_error_table(table: Table) -> Table:
    """Return the definition of the table that stores values an unchecked load failed to convert and set to null."""
    columns = {
        "key_value": "bigint",
        "column_name": "string",
        "rule": "string",
        "raw_value": "string",
    }
    return Table(f"{table.name}_conversion_errors", columns, key_width=2)


def load_unchecked(
    store: TableStore, table: Table, read_staging: ReadTable, as_of: date
) -> DataFrame:
    """Overwrite a warehouse table with all its staged rows, record conversion errors and return the stored table."""
    source = STAGING_BY_TABLE[table]
    staged = read_staging(source)
    writes = [
        lambda: store.replace(
            table, build_warehouse_table(table, staged, read_staging, as_of)
        )
    ]
    if source in constraints.CONVERSIONS:
        error_table = conversion_error_table(table)
        writes.append(
            lambda: store.replace(
                error_table, constraints.find_conversion_errors(staged, source)
            )
        )
    return run_concurrently(store.spark, writes)[0]


def load_checked(
    store: TableStore,
    table: Table,
    settings: LoadSettings,
    keys: DataFrame | None = None,
) -> None:
    """Load the staged rows that satisfy every constraint into a warehouse table, and quarantine the rest.

    Both tables are overwritten unless materialized `keys` are given, in which case only those rows are validated
    and merged. Foreign keys are checked against the stored parent tables, so quarantine cascades. A strict load
    that quarantines any row leaves the warehouse table unchanged and raises `ConstraintViolation`.
    """
    key = table.key
    quarantine = quarantine_table(table)
    key_filter = build_bloom_key_filter(keys, key) if keys is not None else None

    def read_table(source: Table) -> DataFrame:
        return (
            store.read(source)
            if keys is None or source in PARENTS[table]
            else store.read_keys(source, key_filter)
        )

    def merge(target: Table, to_upsert: DataFrame, to_delete: DataFrame) -> None:
        tombstones = (
            store.read_keys(target, key_filter)
            .join(to_delete, key, "left_semi")
            .selectExpr(key, "true AS is_leaving")
        )
        store.upsert(
            target,
            union_all([target.conform(to_upsert), tombstones]),
            deletes=F.col("is_leaving"),
        )

    with temporary_scratch(store.spark) as scratch:
        quarantine_record = F.expr(
            f"if(verdict = 'faulty', struct({', '.join(quarantine.columns)}), NULL)"
        )
        validated = validate_rows(
            table, read_table, scratch, settings.read_time
        ).withColumn("as_staged", quarantine_record)
        if table is FACT:
            transformed = cast_transactions(validated, settings.read_time)
        else:
            transformed = build_warehouse_table(
                table, validated, read_table, settings.as_of
            )

        with store.draft(
            table, table.conform(transformed, "as_staged", "verdict"), "verdict"
        ) as (rows, commit_partition):
            valid_rows = rows.filter("verdict = 'sound'")
            invalid_rows = rows.filter("verdict = 'faulty'").select("as_staged.*")
            if keys is None:
                store.replace(quarantine, invalid_rows)
            else:
                merge(quarantine, invalid_rows, valid_rows)
            if settings.strict and not invalid_rows.isEmpty():
                raise ConstraintViolation(
                    f"{table.name} is refused; see {quarantine.name}"
                )
            if keys is None:
                commit_partition("sound", is_whole_table=True)
            else:
                merge(table, valid_rows, invalid_rows)


def preview_quarantine(read_staging: ReadTable) -> DataFrame:
    """Count the rows that checked loads would quarantine, by table and reason, without loading anything."""
    valid_by_table, reasons = {}, []

    def read_table(table: Table) -> DataFrame:
        return valid_by_table[table] if table in valid_by_table else read_staging(table)

    with temporary_scratch(read_staging(STG_LABELS).sparkSession) as scratch:
        for table in STAGING_BY_TABLE:
            validated = materialize(
                validate_rows(table, read_table, scratch).select(
                    table.key, "reasons", "verdict"
                )
            )
            valid_by_table[table] = validated.filter("verdict = 'sound'")
            reasons.append(
                validated.select(
                    F.lit(table.name).alias("table_name"),
                    F.explode("reasons").alias("reason"),
                )
            )
    return (
        union_all(reasons)
        .groupBy("table_name", "reason")
        .agg(F.count("*").alias("row_count"))
    )


def validate_rows(
    table: Table,
    read_table: ReadTable,
    scratch: Scratch,
    time_parser: Parser = parse_time,
) -> DataFrame:
    """The staged rows of a warehouse table with their `reasons`, such as `gender: too_long`, and `verdict`.

    Transactions come with their labels. Staging is scanned twice. The first scan takes only the keys, on which
    all joins and counts are done. So whole rows are shuffled at most once, and never by a foreign key. The keys of
    transactions are scanned once more if some repeat, or if their missing parents are too many to broadcast.
    """
    key = table.key
    staged = read_table(STAGING_BY_TABLE[table])
    parents = {parent.key: read_table(parent) for parent in PARENTS[table]}
    keys_df = with_foreign_keys(staged).select(key, *parents)
    rules = [
        (key, "null_key", F.isnull(key)),
        *constraints.build_domain_rules(STAGING_BY_TABLE[table], time_parser),
    ]
    if table is FACT:
        staged, rules = with_labels(
            staged, read_table(STG_LABELS)
        ), rules + constraints.build_domain_rules(STG_LABELS)
        if (
            orphan_keys := _find_broadcastable_orphan_keys(
                keys_df, key, parents, scratch
            )
        ) is not None:
            flagged = _with_orphan_reasons(with_foreign_keys(staged), key, orphan_keys)
        else:
            # Materialize the violations so Spark knows their size and can broadcast a small set without shuffling transactions.
            flagged = staged.join(
                scratch.materialize(
                    _find_key_violations(keys_df, key, parents, scratch)
                ),
                key,
                "left",
            )
    else:
        flagged = staged.join(
            _find_key_violations(keys_df, key, parents, scratch), key, "left"
        )
    row_checks = {f"{name}: {rule}": is_violated for name, rule, is_violated in rules}
    return flagged.withColumn(
        "reasons", _violation_reasons(row_checks, "reasons")
    ).selectExpr(
        *staged.columns,
        "if(reasons = '', NULL, sort_array(split(reasons, ','))) AS reasons",
        "if(reasons = '', 'sound', 'faulty') AS verdict",
    )


def append_batch(store: TableStore, table: Table, batch: DataFrame) -> AppendOutcome:
    """Append a batch, or reject it entirely if any key is null, duplicated or already in the table."""
    store.create(table)
    key = F.col(table.key)
    existing_keys = store.read(table).select(key, F.lit(True).alias("is_stored"))
    counts = (
        batch.groupBy(key)
        .agg(F.count("*").alias("copies"))
        .join(existing_keys, table.key, "left")
        .agg(
            F.zeroifnull(F.sum("copies")).alias("rows_offered"),
            F.count("is_stored").alias("conflicting_keys"),
            F.count_if(key.isNull() | (F.col("copies") > 1)).alias("faulty_keys"),
        )
    )
    outcome = AppendOutcome(**counts.first().asDict())
    if not outcome.accepted:
        log.warning("refused a batch for %s: %s", table.name, outcome)
    elif outcome.rows_offered:
        store.append(table, batch)
    return outcome


def _find_key_violations(
    keys_df: DataFrame, key: str, parents: Mapping[str, DataFrame], scratch: Scratch
) -> DataFrame:
    """Return the primary keys that are duplicated or belong to an orphan row, with their `reasons`."""
    if not all(map(fits_broadcast, parents.values())):
        # Materialize the keys because hot key detection scans them again.
        keys_df = scratch.materialize(keys_df)
    flagged, orphan_checks = constraints.mark_orphans(keys_df, key, parents)
    key_checks = {
        f"{name}: no_parent": F.bool_or(is_orphan)
        for name, is_orphan in orphan_checks.items()
    }
    key_checks[f"{key}: repeated_key"] = F.count("*") > 1
    return (
        flagged.groupBy(key)
        .agg(_violation_reasons(key_checks).alias("reasons"))
        .filter("reasons != ''")
    )


def _find_broadcastable_orphan_keys(
    keys_df: DataFrame, key: str, parents: Mapping[str, DataFrame], scratch: Scratch
) -> dict[str, DataFrame] | None:
    """Return orphan values per violated foreign key, or None if they cannot be broadcast or `key` has duplicates."""
    if broadcast_limit(keys_df.sparkSession) <= 0:
        return None
    violations = scratch.materialize(
        constraints.find_violating_values(keys_df, key, parents)
    )
    columns = sorted(violations.agg(F.collect_set("column_name")).first()[0])
    if key in columns or not fits_broadcast(violations):
        return None
    return {
        name: violations.filter(F.col("column_name") == name).selectExpr(
            f"value AS {name}"
        )
        for name in columns
    }


def _with_orphan_reasons(
    df: DataFrame, key: str, orphan_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the same `reasons` as `_find_key_violations`, assuming there are no duplicate primary keys."""
    for name, values in orphan_keys.items():
        df = df.join(
            F.broadcast(values.withColumn(f"_lacks_{name}", F.lit(True))), name, "left"
        )
    checks = {
        f"{name}: no_parent": F.col(f"_lacks_{name}") & F.isnotnull(key)
        for name in orphan_keys
    }
    return df.withColumn("reasons", F.nullif(_violation_reasons(checks), F.lit("")))


def _violation_reasons(checks: Mapping[str, Column], *reason_columns: str) -> Column:
    """Concatenate the existing `reason_columns` and the reason for each violated check, separated by commas."""
    return F.concat_ws(
        ",",
        *reason_columns,
        *(F.when(is_violated, reason) for reason, is_violated in checks.items()),
    )
