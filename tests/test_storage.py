import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelmark.sources import storage, stored_table
from reelmark.sources.schemas import LONG, STRING, build_schema
from reelmark.sources.scratch import (
    checkpoint_root,
    materialize,
    scratch_path,
    scratch_scope,
)
from reelmark.sources.storage import create_marker, require_no_source_overwrite
from reelmark.sources.stored_table import StoredTable
from tests.comparison import assert_same_rows

KEY_VALUE_SCHEMA = build_schema(key=LONG, value=STRING)
CHANGE_SCHEMA = "key long, value string, is_deleted boolean"


@pytest.fixture
def stored(spark, table, tmp_path):
    return StoredTable(
        spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, ["key"]
    ).create(table(KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")]))


def test_creates_table_only_if_not_exists(spark, stored, tmp_path):
    assert_same_rows(stored.create().read(), [(1, "a"), (2, "b")])
    empty_table = StoredTable(spark, str(tmp_path / "new"), KEY_VALUE_SCHEMA).create()
    assert (
        empty_table.exists()
        and empty_table.read().schema == KEY_VALUE_SCHEMA
        and empty_table.read().isEmpty()
    )


def test_merge_upserts_and_deletes_with_compaction(stored, table, monkeypatch):
    monkeypatch.setattr(stored_table, "MOST_FOLDERS", 3)
    snapshot_df = stored.read()
    stored.merge(
        table(CHANGE_SCHEMA, [(1, None, True), (2, "c", False), (3, "d", False)])
    )
    assert_same_rows(stored.read(), [(2, "c"), (3, "d")])
    stored.append(table(KEY_VALUE_SCHEMA, [(1, "back")]))
    assert_same_rows(stored.read(), [(1, "back"), (2, "c"), (3, "d")])
    stored.merge(table(CHANGE_SCHEMA, [(3, None, True)]))
    assert_same_rows(stored.read(), [(1, "back"), (2, "c")])
    assert len({Path(file).parent for file in stored.read().inputFiles()}) <= 3
    stored.compact()
    assert_same_rows(stored.read(), [(1, "back"), (2, "c")])
    assert len({Path(file).parent for file in stored.read().inputFiles()}) == 1
    assert_same_rows(snapshot_df, [(1, "a"), (2, "b")])


def test_active_and_retained_directories_stay_bounded_across_writes(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MOST_FOLDERS", 4)
    large_df = spark.range(100, 5_100).select(
        F.col("id").alias("key"), F.md5(F.col("id").cast("string")).alias("value")
    )
    target_table = StoredTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], retention_seconds=0
    ).create(large_df)
    initial_files = set(target_table.read().inputFiles())
    for key in range(8):
        target_table.append(table(KEY_VALUE_SCHEMA, [(key, "new")]))
    for key in range(6):
        target_table.merge(table(CHANGE_SCHEMA, [(key, "changed", key % 2 == 0)]))
    expected = [(1, "changed"), (3, "changed"), (5, "changed"), (6, "new"), (7, "new")]
    assert_same_rows(target_table.read().filter("key < 100"), expected)
    assert len({Path(file).parent for file in target_table.read().inputFiles()}) <= 4
    assert len(target_table.unused_folders()) <= 4 and initial_files <= set(
        target_table.read().inputFiles()
    )


def test_directories_from_previous_run_are_listed_but_not_deleted(spark, stored, table):
    (previous_dir,) = Path(stored.path).glob("rows-*")
    reopened_table = StoredTable(
        spark, stored.path, KEY_VALUE_SCHEMA, retention_seconds=0
    )
    for _ in range(3):
        reopened_table.replace(table(KEY_VALUE_SCHEMA, [(3, "c")]))
    assert (
        previous_dir.exists() and str(previous_dir) in reopened_table.unused_folders()
    )


def test_read_requires_only_latest_commit(spark, stored, table, tmp_path):
    stored.append(table(KEY_VALUE_SCHEMA, [(3, "c")]))
    pruned_path = shutil.copytree(
        stored.path, tmp_path / "pruned", ignore=shutil.ignore_patterns("0000000000")
    )
    assert StoredTable(spark, str(pruned_path), KEY_VALUE_SCHEMA).read().count() == 3


def test_concurrent_write_conflict_rejects_second_commit(
    spark, stored, table, monkeypatch
):
    original_rename = storage.rename

    def rename_after_concurrent_commit(*args):
        monkeypatch.undo()
        StoredTable(spark, stored.path, KEY_VALUE_SCHEMA).replace(
            table(KEY_VALUE_SCHEMA, [(8, "faster")])
        )
        original_rename(*args)

    monkeypatch.setattr(storage, "rename", rename_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="Another job"):
        stored.replace(table(KEY_VALUE_SCHEMA, [(9, "slower")]))
    assert_same_rows(stored.read(), [(8, "faster")])


def test_append_with_same_label_is_idempotent(stored, table):
    for _ in range(2):
        stored.append(table(KEY_VALUE_SCHEMA, [(3, "c")]), label="batch-0")
    assert stored.read().count() == 3


def test_failed_write_leaves_table_unchanged(spark, stored):
    failing_column = F.when(F.col("id") == 3, F.raise_error("stopped")).otherwise("x")
    with pytest.raises(Exception, match="stopped"):
        stored.replace(
            spark.range(4).select(
                F.col("id").alias("key"), failing_column.alias("value")
            )
        )
    assert_same_rows(stored.read(), [(1, "a"), (2, "b")])


def test_scratch_paths_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    materialized_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_path = scratch_path(spark, "note")
        create_marker(spark, scoped_path)
        assert (
            scoped_path.startswith(checkpoint_root(spark))
            and Path(scoped_path).exists()
        )
    assert not Path(scoped_path).exists() and materialized_df.count() == 3


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(cluster_session)


def test_rejects_output_path_containing_source(spark):
    require_no_source_overwrite(spark, "/data/out", "/data/output.csv")
    with pytest.raises(ValueError):
        require_no_source_overwrite(spark, "file:/data/", "/data/titles.csv")
