"""Test write atomicity, idempotency and compaction of stored tables, and scratch directory handling."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import assert_true, col

from millrace import scratch
from millrace.session import run_concurrently
from millrace.sources.files import Location
from millrace.sources.store import DIRS_PER_COMPACTION, Store
from tests.support import assert_rows_equal, frame


def make_key_value_df(spark, *rows):
    return frame(spark, "key string, value int", rows)


def reopen_table(store, name):
    """Open the table through a new Store instance, as another process would."""
    return Store(store.spark, store.root.path).table(name)


def test_replace_is_atomic_and_affects_only_target_table(spark, store):
    store.table("kept").replace(make_key_value_df(spark, ("k", 0)))
    table = store.table("costs")
    table.replace(make_key_value_df(spark, ("a", 1)))
    table.replace(make_key_value_df(spark, ("b", 2), ("b", 2)))
    with pytest.raises(Exception, match="boom"):
        table.replace(
            spark.range(9).filter(assert_true(col("id") < 8, "boom").isNull())
        )
    assert_rows_equal(reopen_table(store, "costs").read(), [("b", 2), ("b", 2)])
    assert_rows_equal(spark.read.parquet(*table.folders()), [("b", 2), ("b", 2)])
    assert store.names() == ["costs", "kept"]


def test_empty_table_preserves_schema(spark, store):
    store.table("nothing").replace(make_key_value_df(spark))
    assert reopen_table(store, "nothing").read().dtypes == [
        ("key", "string"),
        ("value", "int"),
    ]


def test_labeled_append_is_idempotent(spark, store):
    for label, value in (("one", 1), ("two", 2), ("two", 2), ("one", 1)):
        reopen_table(store, "log").append(make_key_value_df(spark, ("a", value)), label)
    assert_rows_equal(reopen_table(store, "log").read(), [("a", 1), ("a", 2)])


def test_merge_upserts_and_deletes_all_rows_for_a_key(spark, store):
    table = store.table("t")
    initial_rows = [("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)]
    table.merge(make_key_value_df(spark, *initial_rows), ["key"], "first")
    table.merge(
        make_key_value_df(spark, ("a", 6), (None, 7), ("d", 8)),
        ["key"],
        "second",
        deleted=make_key_value_df(spark, ("b", 0), ("a", 0)),
    )
    assert_rows_equal(
        reopen_table(store, "t").read(), [("a", 6), ("c", 4), (None, 7), ("d", 8)]
    )
    assert_rows_equal(table.read(before="second"), initial_rows)
    assert_rows_equal(
        table.read(matching=frame(spark, "key string", [(None,), ("b",), ("c",)])),
        [("c", 4), (None, 7)],
    )
    assert_rows_equal(
        spark.read.parquet(*table.folders()), [("a", 6), ("c", 4), (None, 7), ("d", 8)]
    )


def test_merge_rewrites_only_affected_partitions(spark, store):
    table = store.table("t")
    table.merge(
        make_key_value_df(spark, ("a", 1), ("bb", 2), ("cc", 3), ("ddd", 4)),
        ["key"],
        partition_by="length(key)",
    )
    unchanged_dir, updated_dir, deleted_dir = table.folders()
    table.merge(
        make_key_value_df(spark, ("bb", 5)),
        ["key"],
        deleted=make_key_value_df(spark, ("ddd", 0)),
    )
    assert_rows_equal(reopen_table(store, "t").read(), [("a", 1), ("bb", 5), ("cc", 3)])
    assert_rows_equal(
        table.read(near=make_key_value_df(spark, ("zz", 0))), [("bb", 5), ("cc", 3)]
    )
    assert_rows_equal(table.read(matching=frame(spark, "key string", [("ddd",)])), [])
    assert unchanged_dir in table.folders() and table.superseded_folders() == [
        updated_dir,
        deleted_dir,
    ]


def test_many_appends_are_compacted(spark, store):
    table = store.table("log")
    batch_ids = range(DIRS_PER_COMPACTION + 1)
    for batch_id in batch_ids:
        table.append(make_key_value_df(spark, ("a", batch_id)), f"batch{batch_id}")
    assert_rows_equal(
        reopen_table(store, "log").read(), [("a", batch_id) for batch_id in batch_ids]
    )
    assert len(table.folders()) == 2
    assert len(table.superseded_folders()) == DIRS_PER_COMPACTION
    assert not any(
        folder.startswith(tuple(table.superseded_folders()))
        for folder in table.folders()
    )


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, store):
    for value in range(2):
        store.table("costs").replace(make_key_value_df(spark, ("a", value)))
    with pytest.raises(AnalysisException):
        spark.read.parquet(store.table("costs").location.path)


def test_fresh_store_is_published_atomically(spark, store):
    store.table("old").replace(make_key_value_df(spark))
    with pytest.raises(RuntimeError), store.fresh() as staging_store:
        staging_store.table("half").replace(make_key_value_df(spark))
        raise RuntimeError
    with store.fresh() as staging_store:
        staging_store.table("new").replace(make_key_value_df(spark))
        assert store.names() == ["old"]
    assert store.names() == ["new"]
    assert store.superseded_folders() == [
        (store.root / name).path for name in ("generation=000001", "old")
    ]


@pytest.mark.parametrize("name", ["", "..", "../other", "a/b", "_runs"])
def test_store_rejects_path_traversal_and_invalid_table_names(store, name):
    with pytest.raises(ValueError, match="not a usable name"):
        store.table(name)


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    outer_df = scratch.save(spark.range(3))
    with scratch.scratch_scope():
        [inner_df] = run_concurrently(spark, lambda: scratch.save(spark.range(2)))
        scratch_file = Location(spark, inner_df.inputFiles()[0])
        assert (
            scratch.get_checkpoint_dir(spark).removeprefix("file:") in scratch_file.path
        )
        assert scratch_file.exists()
    assert not scratch_file.exists()
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)
