"""Tests for table publishing and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from billweave.errors import ConcurrentRunError, MissingTableError, SetupError
from billweave.operators.reshape import create_literal_table
from billweave.sources.keyed_table import UpsertTable
from billweave.sources.scratch import materialize, shared_folder
from billweave.sources.store import MAX_FOLDERS, Store
from tests.rows import texts


def test_publish_commits_tables_and_metadata_with_snapshot_isolation(spark, store):
    store.publish({"state": spark.range(1)}, {"log": spark.range(1)}, step=1)
    snapshot_df = store.read("state")
    store.publish({"state": spark.range(5, 6)}, {"log": spark.range(5, 6)}, step=2)
    reopened = Store(spark, store.folder.location)
    assert (texts(reopened.read("state")), texts(reopened.read("log"))) == (
        [(5,)],
        [(0,), (5,)],
    )
    assert (reopened.notes, reopened.tables["log"].rows) == ({"step": 2}, 2)
    assert texts(snapshot_df) == [(0,)]


def test_failed_write_publishes_nothing(spark, store):
    with pytest.raises(PySparkException, match="broken"):
        store.publish(
            {
                "fine": spark.range(1),
                "bad": spark.range(1).selectExpr("int(raise_error('broken')) AS id"),
            }
        )
    with pytest.raises(MissingTableError):
        Store(spark, store.folder.location).read("fine")


def test_publish_raises_after_concurrent_commit(spark, store):
    Store(spark, store.folder.location).publish(winner="other")
    with pytest.raises(ConcurrentRunError):
        store.publish(winner="this")
    assert Store(spark, store.folder.location).notes == {"winner": "other"}


def test_store_loads_latest_manifest_after_each_publish(spark, store):
    for step in range(1, 11):
        store.publish(step=step)
        assert Store(spark, store.folder.location).notes == {"step": step}


def test_upserts_keep_highest_version_across_compactions(spark, store):
    schema = "key string, version int, value string"
    table = UpsertTable(store, "rows", schema, ["key"], "version", max_batches=2)
    for batch in (
        [("a", 5, "new")],
        [("a", 1, "old"), ("b", 1, "old")],
        [("b", 2, None)],
        [("a", 4, "late")],
    ):
        store.publish(*table.upsert(create_literal_table(spark, schema, batch)))
    assert texts(table.read()) == [("a", 5, "new"), ("b", 2, None)]
    assert store.tables["rows"].rows == 3


def test_append_compacts_small_folders_without_rewriting_largest(spark, store):
    store.publish(appending={"log": spark.range(-1000, 0)})
    (largest_folder,) = store.tables["log"].folders
    for i in range(40):
        store.publish(appending={"log": spark.range(i, i + 1, numPartitions=1)})
        assert len(store.tables["log"].folders) <= MAX_FOLDERS
    assert largest_folder in store.tables["log"].folders
    assert texts(store.read("log")) == [(i,) for i in range(-1000, 40)]


def test_run_deletes_only_its_own_unused_folders_and_lists_others(spark, store):
    store.publish({"state": spark.range(1)})
    previous_run_folder = store.folder.path(store.tables["state"].folders[0])
    store.folder.create_text("state/notes.txt", "not the store's")
    reopened = Store(spark, store.folder.location)
    for num_rows in (2, 3):
        reopened.publish({"state": spark.range(num_rows)})
    reopened.free_unused()
    assert reopened.unused_folders() == [previous_run_folder]
    assert (
        len(reopened.folder.matching("state/*")),
        reopened.read("state").count(),
    ) == (3, 3)


def test_materialize_writes_to_shared_folder(spark):
    (file_uri,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(file_uri.removeprefix("file:")).is_relative_to(
        shared_folder(spark).removeprefix("file:")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
