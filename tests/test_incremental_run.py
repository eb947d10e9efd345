"""Test that incremental runs match full rebuilds and that publishing is atomic."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from bankmart import schemas
from bankmart.operators.frames import union_all
from bankmart.plans import jobs
from bankmart.plans.warehouse_run import run_warehouse
from bankmart.schemas import DIM_ACCOUNTS, DIM_CUSTOMERS, FACT
from bankmart.sources.files import FileSystem
from bankmart.sources.scratch import temporary_scratch
from bankmart.sources.store import TableStore
from bankmart.warehouse.load import validate_rows, quarantine_table
from bankmart.warehouse.progress import RECORDED_TABLES, compact_warehouse
from bankmart.warehouse.publish import current_publication, publish
from tests.brute_force import connect_after_deliveries, with_star_schema
from tests.support import assert_matches_sql, row_multiset, connect, collect_tuples
from tests.test_warehouse import assert_tables_match


def get_row_states(connection, table) -> dict:
    """Map each staged key to its loaded row, or to None if it is quarantined."""
    staged_keys = connection.sql(
        f"SELECT {table.key} FROM {schemas.STAGING_BY_TABLE[table].name}"
    ).fetchall()
    loaded_rows = connection.table(table.name).to_arrow_table().to_pylist()
    return {key: None for (key,) in staged_keys} | {
        row[table.key]: row for row in loaded_rows
    }


def diff_row_states(before_conn, after_conn) -> list[tuple]:
    changes = []
    for table in schemas.STAR_TABLES:
        old_rows, new_rows = get_row_states(before_conn, table), get_row_states(
            after_conn, table
        )
        for key, row in new_rows.items():
            old_state = (
                "absent"
                if key not in old_rows
                else "loaded" if old_rows[key] else "quarantined"
            )
            new_state = "loaded" if row else "quarantined"
            if old_state != new_state:
                changes.append((table.name, key, old_state, new_state, None))
            elif row != old_rows[key]:
                changed_columns = sorted(
                    name for name in row if row[name] != old_rows[key][name]
                )
                changes.append(
                    (table.name, key, old_state, new_state, ",".join(changed_columns))
                )
    return changes


@pytest.mark.parametrize("export", ["sample_export", "awkward_export"])
def test_incremental_run_matches_full_rebuild_and_reports_all_changes(
    spark, request, export, tmp_path
):
    export_dir = request.getfixturevalue(export)
    store = TableStore(spark, tmp_path)
    before_conn = with_star_schema(connect(export_dir))
    after_conn = with_star_schema(connect_after_deliveries(export_dir))

    assert row_multiset(
        jobs.warehouse_incremental_run(spark, export_dir, store.root)
    ) == row_multiset(diff_row_states(before_conn, after_conn))
    assert_tables_match(store, after_conn)
    with temporary_scratch(spark) as scratch:
        for table in (DIM_CUSTOMERS, DIM_ACCOUNTS, FACT):
            invalid_df = validate_rows(table, store.read, scratch).filter(
                "verdict = 'faulty'"
            )
            assert sorted(
                collect_tuples(store.read(quarantine_table(table)))
            ) == sorted(collect_tuples(quarantine_table(table).conform(invalid_df)))


def test_parent_changes_cascade_across_interruptions_publications_and_config_changes(
    spark, tmp_path, monkeypatch
):
    feeds_dir = tmp_path / "feeds"
    store = TableStore(spark, tmp_path / "warehouse")
    publish_dir = str(tmp_path / "published")
    (feeds_dir / "customers").mkdir(parents=True)
    (feeds_dir / "customers.csv").write_text(
        "customer_id,gender,birth_date\n1,F,2000-06-01\n"
    )
    (feeds_dir / "accounts.csv").write_text("account_id,customer_id\n10,1\n20,2\n")
    transactions_csv = "transaction_id,account_id,transaction_at\n100,10,\n200,20,\n300,20,2024-03-01T10:00:00.5Z\n"
    (feeds_dir / "transactions.csv").write_text(transactions_csv)

    def run_incremental(as_of=date(2025, 1, 1), **options) -> list[tuple]:
        report = run_warehouse(
            spark, str(feeds_dir), store.root, as_of, incremental=True, **options
        )
        return (
            sorted(
                collect_tuples(union_all(report.changes.values()).drop("table_name"))
            )
            if report.changes
            else []
        )

    def inject_failure(*args):
        if DIM_ACCOUNTS in args or len(args) > 1:
            raise InterruptedError

    def get_published_keys(table) -> list[int]:
        publication_dir = current_publication(spark, publish_dir).removeprefix("file:")
        return sorted(
            pq.read_table(f"{publication_dir}/{table.name}")[table.key].to_pylist()
        )

    run_incremental()
    (feeds_dir / "customers" / "1.csv").write_text(
        "customer_id,gender,birth_date\n1,MF,\n2,M,2000-06-01\n"
    )
    with pytest.raises(InterruptedError):
        run_incremental(on_loaded=inject_failure)
    with pytest.raises(ValueError, match="finish a run"):
        compact_warehouse(store)
    publish(spark, store.root, publish_dir)
    assert (get_published_keys(DIM_ACCOUNTS), get_published_keys(FACT)) == ([10], [100])

    quarantined = ("loaded", "quarantined", None)
    released = ("quarantined", "loaded", None)
    assert run_incremental() == [
        (1, *quarantined),
        (2, "absent", "loaded", None),
        (10, *quarantined),
        (20, *released),
        (100, *quarantined),
        (200, *released),
    ]
    reasons = sorted(
        collect_tuples(store.read(quarantine_table(FACT)).select(FACT.key, "reasons"))
    )
    assert reasons == [
        (100, ["account_id: no_parent"]),
        (300, ["transaction_at: bad_time"]),
    ]

    compact_warehouse(store)
    versions = list(map(store.version, RECORDED_TABLES))
    assert (
        run_incremental() == []
        and list(map(store.version, RECORDED_TABLES)) == versions
    )
    assert run_incremental(date(2025, 7, 1), iso_times=True) == [
        (2, "loaded", "loaded", "age"),
        (300, *released),
    ]
    assert (datetime(2024, 3, 1, 10, 0, 0, 500_000),) in collect_tuples(
        store.read(FACT).select("transaction_at")
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "make_marker", inject_failure)
        publish(spark, store.root, publish_dir)
    assert get_published_keys(FACT) == [100]
    publish(spark, store.root, publish_dir)
    assert (get_published_keys(FACT), get_published_keys(schemas.DIM_DATE)) == (
        [200, 300],
        [],
    )


def test_publication_contains_loaded_rows_as_plain_parquet(
    spark, awkward_export, tmp_path
):
    totals = {
        name: metrics
        for name, *metrics in collect_tuples(
            jobs.warehouse_publish(spark, awkward_export, str(tmp_path))
        )
    }
    reference_conn = with_star_schema(connect_after_deliveries(awkward_export))
    for table in schemas.STAR_TABLES:
        published = pq.read_table(tmp_path / "publication-0000000002" / table.name)
        assert_matches_sql(published, reference_conn, f"FROM {table.name}")
        keys = published[table.key].to_pylist()
        null_count = sum(column.null_count for column in published.columns)
        total_amount = (
            sum(published["amount"].drop_null().to_pylist()) if table is FACT else None
        )
        assert totals[table.name] == [
            len(keys),
            len(keys),
            sum(keys),
            null_count,
            total_amount,
        ]
