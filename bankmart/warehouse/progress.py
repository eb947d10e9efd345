"""Checkpoint each table after a completed run, and detect changes since that checkpoint.

Checkpoints are written once, at the very end of a run. An interrupted run therefore leaves the previous
checkpoints in place, and the next run reprocesses all changes since then.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.operators.frames import create_local_df, union_all
from bankmart.operators.keyed import build_bloom_key_filter
from bankmart.operators.lookup import join_lookups
from bankmart.schemas import ALL_TABLES, PARENTS, SOURCES, STAR_TABLES, Table
from bankmart.sources.store import TableStore
from bankmart.warehouse.load import LoadSettings, quarantine_table
from bankmart.warehouse.transforms import with_foreign_keys

LAST_RUN = Table(
    "last_run", {"table_name": "string", "version": "bigint", "settings": "string"}
)
RECORDED_TABLES = (*ALL_TABLES, *map(quarantine_table, STAR_TABLES))


class TableCheckpoint(NamedTuple):
    """A table's version and the load settings that affect its rows."""

    version: int
    settings: str


def last_run(store: TableStore) -> dict[str, TableCheckpoint]:
    """Return the checkpoints by table name, or an empty dict if no run has completed."""
    rows = store.read(LAST_RUN).collect() if store.exists(LAST_RUN) else []
    return {name: TableCheckpoint(*values) for name, *values in rows}


def record_run(store: TableStore, settings: LoadSettings) -> None:
    _record(store, {table.name: settings.shaping(table) for table in RECORDED_TABLES})


def compact_warehouse(store: TableStore) -> None:
    """Compact each table into one directory, so that reads no longer have to merge changes."""
    checkpoints = last_run(store)
    if not checkpoints or any(
        store.version(table) != checkpoints[table.name].version
        for table in RECORDED_TABLES
    ):
        raise ValueError(f"finish a run in {store.root} before compacting it")
    for table in RECORDED_TABLES:
        store.compact(table)
    _record(
        store, {name: checkpoint.settings for name, checkpoint in checkpoints.items()}
    )


def get_row_changes(
    store: TableStore, table: Table, checkpoints: Mapping[str, TableCheckpoint]
) -> DataFrame:
    """Return the rows whose state changed since the checkpoint, or that are still loaded with different values.

    The state is `absent`, `quarantined` or `loaded`. Only keys written since the checkpoint are compared.
    """
    key = table.key
    tables_by_state = {"loaded": table, "quarantined": quarantine_table(table)}
    written_keys = union_all(
        store.written_keys(target, checkpoints[target.name].version)
        for target in tables_by_state.values()
    )
    key_filter = build_bloom_key_filter(written_keys, key)
    versions = union_all(
        store.read_keys(target, key_filter, version).selectExpr(
            key,
            f"'{state}' AS state_{snapshot}",
            *[f"struct(*) AS {snapshot}"] * (target is table),
        )
        for state, target in tables_by_state.items()
        for snapshot, version in {
            "before": checkpoints[target.name].version,
            "after": None,
        }.items()
    )
    diff_sql = ", ".join(
        f"if(before.{name} <=> after.{name}, NULL, '{name}')"
        for name in sorted(table.columns)
    )
    return (
        versions.groupBy(key)
        .agg(
            *(
                F.first(name, ignorenulls=True).alias(name)
                for name in versions.columns[1:]
            )
        )
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{key} AS key_value",
            "coalesce(state_before, 'absent') AS state_before",
            "coalesce(state_after, 'absent') AS state_after",
            f"if(before IS NULL OR after IS NULL, NULL, concat_ws(',', {diff_sql})) AS changed_columns",
        )
        .filter("state_before != state_after OR changed_columns != ''")
    )


def get_affected_keys(
    store: TableStore,
    table: Table,
    checkpoints: Mapping[str, TableCheckpoint],
    changes: Mapping[str, DataFrame],
) -> DataFrame:
    """Return the keys to revalidate, given the materialized `get_row_changes` results for the parent tables.

    These are the keys staged since the checkpoint, plus the children of added or removed parent rows. A new
    parent can only affect quarantined rows, so loaded rows are scanned only when a parent was removed.
    """
    affected_keys = [
        store.written_keys(source, checkpoints[source.name].version)
        for source in SOURCES[table]
    ]
    # Rows written by an interrupted run may depend on parent changes that have since been reverted.
    affected_keys += [
        store.written_keys(target, checkpoints[target.name].version)
        for target in (table, quarantine_table(table))
    ]

    quarantined = with_foreign_keys(store.read(quarantine_table(table)))
    for parent in PARENTS[table]:
        parent_key = F.col("key_value").alias(parent.key)
        added_or_removed = changes[parent.name].filter(
            "(state_before = 'loaded') != (state_after = 'loaded')"
        )
        join_inputs = [
            (quarantined, added_or_removed),
            (store.read(table), added_or_removed.filter("state_before = 'loaded'")),
        ]
        for children, parents in join_inputs:
            if not parents.isEmpty():
                child_keys = children.select(table.key, parent.key)
                affected_keys.append(
                    join_lookups(
                        child_keys,
                        {parent.key: parents.select(parent_key)},
                        "left_semi",
                        row_id=table.key,
                    )
                )
    return union_all(keys.select(table.key) for keys in affected_keys).distinct()


def _record(store: TableStore, settings: Mapping[str, str]) -> None:
    checkpoints = [
        (table.name, store.version(table), settings[table.name])
        for table in RECORDED_TABLES
    ]
    store.replace(LAST_RUN, create_local_df(store.spark, checkpoints, LAST_RUN))
