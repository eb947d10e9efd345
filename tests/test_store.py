from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from bankmart.schemas import Table
from bankmart.session import run_concurrently
from bankmart.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_path,
    scratch_scope,
    temporary_scratch,
)
from bankmart.sources.store import TableStore
from tests.support import collect_tuples

NOTES = Table("notes", {"id": "bigint", "note": "string"})


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "an [odd] name-%41")


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(rows, NOTES.ddl).coalesce(1)


def stored(store):
    return sorted(collect_tuples(store.read(NOTES)))


def folder_kinds(store):
    return [
        folder.name.split("-")[1]
        for folder in sorted(Path(store.root, NOTES.name).iterdir())
    ]


def test_create_initializes_empty_table_and_preserves_existing_data(store, notes):
    with pytest.raises(FileNotFoundError):
        store.read(NOTES)
    store.create(NOTES)
    assert stored(store) == [] and dict(store.read(NOTES).dtypes) == NOTES.columns
    store.append(NOTES, notes((1, "a")))
    store.create(NOTES)
    assert stored(store) == [(1, "a")]


def test_conform_enforces_declared_schema(spark):
    columns = {"id": "bigint", "price": "decimal(4,2)", "is_old": "boolean"}
    table = Table("prices", columns, defaults={"is_old": "false"})
    df = spark.sql("SELECT 1.005 AS price, 'x' AS extra, 7 AS id")
    assert collect_tuples(table.conform(df)) == [(7, Decimal("1.01"), False)]
    with pytest.raises(ValueError, match="lack price"):
        table.conform(spark.range(1))


def test_last_write_wins_including_nulls(store, notes):
    store.replace(NOTES, notes((1, "a"), (2, "b")))
    snapshot_df = store.read(NOTES)
    store.upsert(NOTES, notes((2, "c"), (3, "d")))
    store.append(NOTES, notes((4, "e")))
    store.upsert(NOTES, notes((2, None), (4, "f")))
    assert stored(store) == [(1, "a"), (2, None), (3, "d"), (4, "f")]
    assert sorted(collect_tuples(snapshot_df)) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("compact", [False, True])
def test_deleted_key_is_absent_until_reinserted(store, notes, compact):
    store.upsert(NOTES, notes((1, "a"), (2, "b"), (9, None)), deletes=F.isnull("note"))
    store.upsert(NOTES, notes((1, None), (2, None), (3, "c")), deletes=F.isnull("note"))
    if compact:
        store.compact(NOTES)
    assert stored(store) == [(3, "c")]
    store.append(NOTES, notes((2, "d")))
    assert stored(store) == [(2, "d"), (3, "c")]


def test_replace_supports_self_referencing_query(store, notes):
    store.replace(NOTES, notes((1, "a")))
    store.replace(NOTES, store.read(NOTES).withColumn("note", F.upper("note")))
    assert stored(store) == [(1, "A")]
    assert [Path(path).name for path in store.superseded()] == ["0000000001-full"]


@pytest.mark.parametrize("write", ["replace", "append", "upsert"])
def test_failed_write_leaves_table_unchanged(spark, store, notes, write):
    store.replace(NOTES, notes((1, "a")))
    failing_df = spark.range(0, 40, numPartitions=4).withColumn(
        "note", F.when(F.col("id") == 39, F.raise_error("stop"))
    )
    with pytest.raises(Exception, match="stop"):
        getattr(store, write)(NOTES, failing_df)
    assert stored(store) == [(1, "a")]
    store.upsert(NOTES, notes((2, "b")))
    assert stored(store) == [(1, "a"), (2, "b")]


def test_files_without_success_marker_are_ignored(store, notes):
    store.replace(NOTES, notes((1, "a")))
    writer = notes((1, "half written")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(f"{store.root}/notes/0000000002-full")
    assert stored(store) == [(1, "a")]


def test_batch_append_is_idempotent_across_compaction(store, notes):
    store.append(NOTES, notes((1, "a")), batch_id=0)
    store.append(NOTES, notes((1, "a")), batch_id=0)
    store.append(NOTES, notes((2, "b")), batch_id=1)
    store.compact(NOTES)
    store.append(NOTES, notes((2, "b")), batch_id=1)
    assert stored(store) == [(1, "a"), (2, "b")]


def test_compaction_runs_only_on_request(store, notes):
    store.seed(NOTES, notes((0, "kept"), (1, "old")))
    for step in range(3):
        store.upsert(NOTES, notes((1, f"step {step}"), (10 + step, "new")))
    assert list(store.superseded()) == []
    store.compact(NOTES)
    store.compact(NOTES)
    assert folder_kinds(store) == ["seed", "upsert", "upsert", "upsert", "full"]
    assert len(list(store.superseded())) == 3
    assert stored(store) == [
        (0, "kept"),
        (1, "step 2"),
        *((10 + step, "new") for step in range(3)),
    ]
    assert sorted(collect_tuples(store.read_seed(NOTES))) == [(0, "kept"), (1, "old")]


def test_reads_previous_version_and_keys_written_since(store, notes):
    store.replace(NOTES, notes((1, "a"), (2, "b")))
    version = store.version(NOTES)
    store.upsert(NOTES, notes((2, "c"), (3, "d")))
    assert sorted(collect_tuples(store.read(NOTES, version))) == [(1, "a"), (2, "b")]
    assert sorted(collect_tuples(store.written_keys(NOTES, version))) == [(2,), (3,)]
    store.replace(NOTES, notes((4, "e")))
    assert set(collect_tuples(store.written_keys(NOTES, version))) == {
        (1,),
        (2,),
        (3,),
        (4,),
    }


def test_scratch_tables_are_written_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in files
    )


def test_temporary_scratch_cleans_up_only_its_own_tables(spark):
    with temporary_scratch(spark) as scratch:
        temp_df = scratch.materialize(spark.range(3))
        retained_df = materialize(temp_df)
    assert not any(Path(urlparse(file).path).exists() for file in temp_df.inputFiles())
    assert retained_df.count() == 3


def test_scratch_scope_cleans_up_its_tables_on_failure(spark):
    outer_df = materialize(spark.range(3))
    with pytest.raises(RuntimeError, match="stopped"), scratch_scope(spark):
        scoped_dfs = [
            materialize(outer_df),
            *run_concurrently(spark, [lambda: materialize(outer_df)]),
        ]
        assert [df.count() for df in scoped_dfs] == [3, 3]
        raise RuntimeError("stopped")
    assert not any(
        Path(urlparse(file).path).exists()
        for df in scoped_dfs
        for file in df.inputFiles()
    )
    assert materialize(outer_df).count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_path_requires_shared_folder_on_cluster(master):
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")
