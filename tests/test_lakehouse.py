"""Tests for atomic commits and write isolation in the lakehouse."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from moraine.maintenance import compact_tables, unused_folders
from moraine.sources.folders import scratch_folder, get_shared_dir, stage
from moraine.sources.lakehouse import Lakehouse
from moraine.sources.manifest import ConcurrentWriteError
from tests.support import assert_same_rows


@pytest.fixture
def lake(spark, odd_dir, output_dir):
    return Lakehouse(spark, odd_dir, output_dir)


def test_writes_are_isolated_until_committed(lake):
    original_df = lake.read("bronze_orders")
    lake.append("bronze_orders", original_df.limit(2))
    lake.replace("schema_registry", lake.read("schema_registry").limit(1))
    assert lake.read("bronze_orders").count() == original_df.count() + 2
    assert_same_rows(lake.reopened().read("bronze_orders"), original_df)

    lake.commit()
    assert lake.reopened().read("bronze_orders").count() == original_df.count() + 2
    assert lake.reopened().read("schema_registry").count() == 1


def test_failed_write_leaves_table_unchanged(spark, lake):
    original_df = lake.publish("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        lake.publish(
            "numbers",
            spark.range(100).selectExpr(
                "IF(id < 99, id, raise_error('stopped')) AS id"
            ),
        )
    assert_same_rows(lake.reopened().read("numbers"), original_df)


def test_overwrite_preserves_reader_snapshot(spark, lake):
    snapshot_df = lake.publish("numbers", spark.range(3))
    lake.publish("numbers", spark.range(5))
    assert (snapshot_df.count(), lake.read("numbers").count()) == (3, 5)


def test_appends_are_merged_only_by_compaction(spark, lake):
    for i in range(4):
        assert lake.append("numbers", spark.range(i, i + 1)).collect() == [(i,)]
    lake.commit()
    appended_folders = lake.folders("numbers")
    assert len(appended_folders) == 4

    assert compact_tables(spark, lake.data_dir, lake.output_dir) == ["numbers"]
    assert compact_tables(spark, lake.data_dir, lake.output_dir) == []
    assert_same_rows(lake.reopened().read("numbers"), spark.range(4))
    assert unused_folders(spark, lake.data_dir, lake.output_dir) == sorted(
        appended_folders[1:]
    )


def test_upsert_handles_null_keys_deletes_and_compaction(spark, lake):
    batches = [
        [("a", 1, False), (None, 1, False), ("b", 1, None)],
        [("a", None, True), (None, 2, False)],
        [("a", 3, False), ("unknown", None, True)],
        [(None, None, True), ("b", 4, False)],
    ]
    expected = {}
    for changes in batches:
        lake.upsert(
            "counts",
            spark.createDataFrame(changes, "key string, count int, is_deleted boolean"),
            ["key"],
        )
        if changes is batches[2]:
            assert lake.compact("counts")
        lake.commit()
        expected |= {key: count for key, count, _ in changes}
        assert_same_rows(
            lake.reopened().read("counts"),
            [entry for entry in expected.items() if entry[1]],
        )


def test_concurrent_writes_conflict_only_on_the_same_table(spark, lake):
    independent_writer = lake.reopened()
    conflicting_writer = lake.reopened()
    lake.publish("first", spark.range(1))
    independent_writer.publish("second", spark.range(2))
    with pytest.raises(ConcurrentWriteError):
        conflicting_writer.publish("first", spark.range(3))
    assert [lake.reopened().read(table).count() for table in ("first", "second")] == [
        1,
        2,
    ]


def test_missing_inputs_raise_but_bronze_defaults_to_empty(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Lakehouse(spark, str(tmp_path / "mistyped"))
    lake = Lakehouse(spark, str(tmp_path))
    assert lake.read("bronze_items").isEmpty()
    with pytest.raises(AnalysisException):
        lake.read("event_files")


def test_scratch_folder_is_created_in_shared_dir_and_cleaned_up(spark):
    with scratch_folder(spark) as scratch_dir:
        assert stage(spark.range(3), scratch_dir).count() == 3
        assert os.path.dirname(scratch_dir) == spark.conf.get("spark.checkpoint.dir")
    assert not os.path.exists(scratch_dir)


def test_shared_dir_must_be_configured_on_a_cluster():
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_session)
