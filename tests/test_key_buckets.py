"""Tests for bucket pruning and incremental compaction of tables bucketed by key."""

from __future__ import annotations

import pytest

from moraine.maintenance import cluster_bronze, compact_tables, unused_folders
from moraine.operators.silver import around
from moraine.plans.ingest import ingest_event_backlog
from moraine.plans.layers import create_lakehouse_layers
from moraine.plans.silver import silver_incremental_upsert
from moraine.session import overridden
from moraine.sources.key_buckets import parse_bucket_id
from moraine.sources.lakehouse import Lakehouse
from moraine.streaming import layers
from tests.support import (
    IncrementalLakehouse,
    assert_matches_definition,
    assert_same_rows,
    write_tables,
)


@pytest.fixture
def lake(spark, output_dir):
    lake = Lakehouse(spark, None, output_dir)
    lake.replace(
        "counts", spark.range(400).selectExpr("nullif(id, 0) AS key", "0 AS count")
    )
    lake.cluster("counts", ["key"], 16)
    lake.commit()
    return lake


def get_scanned_buckets(df) -> set[int]:
    return {parse_bucket_id(path.rpartition("/")[0]) for path in df.inputFiles()} - {
        None
    }


def test_compaction_rewrites_only_changed_buckets(spark, lake):
    old_folders = set(lake.folders("counts"))
    already_unused = set(unused_folders(spark, None, lake.output_dir))
    changes_df = spark.createDataFrame(
        [(None, 1, False), (7, None, True)], "key long, count int, is_deleted boolean"
    )
    lake.upsert("counts", changes_df, ["key"])
    lake.append("counts", spark.createDataFrame([(1000, 2)], "key long, count int"))
    lake.commit()
    assert compact_tables(spark, None, lake.output_dir) == ["counts"]
    assert compact_tables(spark, None, lake.output_dir) == []

    current_folders = set(lake.reopened().folders("counts", with_changes=True))
    assert len(current_folders) == 16 and 1 <= len(current_folders - old_folders) <= 3
    unchanged_rows = [(key, 0) for key in range(1, 400) if key != 7]
    assert_same_rows(
        lake.reopened().read("counts"), [(None, 1), (1000, 2), *unchanged_rows]
    )
    replaced_folders = set(lake.folders("counts", with_changes=True)) - current_folders
    assert (
        set(unused_folders(spark, None, lake.output_dir))
        == already_unused | replaced_folders
    )


def test_lookup_prunes_buckets_and_includes_later_writes(spark, lake):
    lake.upsert(
        "counts", spark.createDataFrame([(5, 1)], "key long, count int"), ["key"]
    )
    lake.append("counts", spark.createDataFrame([(1000, 2)], "key long, count int"))
    pruned_df = lake.read(
        "counts", near=spark.createDataFrame([(None,), (5,), (6,), (1000,)], "key int")
    )
    assert len(get_scanned_buckets(pruned_df)) <= 4
    assert_same_rows(
        pruned_df.filter("key IS NULL OR key IN (5, 6, 1000)"),
        [(None, 0), (5, 1), (6, 0), (1000, 2)],
    )


def test_skewed_key_is_written_by_multiple_tasks(spark, output_dir):
    lake = Lakehouse(spark, None, output_dir)
    lake.replace(
        "items",
        spark.range(60_000).selectExpr(
            "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS item"
        ),
    )
    small_partition_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    with overridden(spark, small_partition_conf):
        lake.cluster("items", ["key"], 8)
    assert len(lake.read("items", near=spark.range(1).toDF("key")).inputFiles()) > 1


def test_upsert_rejects_key_other_than_bucket_key(lake):
    with pytest.raises(ValueError, match="another key"):
        lake.upsert("counts", lake.read("counts").limit(1), ["count"])


def test_incremental_batch_prunes_bronze_buckets(
    spark, sample_dir, tmp_path, output_dir, monkeypatch
):
    source = IncrementalLakehouse(sample_dir, tmp_path / "data")
    bucket_counts = []
    source.land(500)
    layers.stream_events_to_gold(spark, source.data_dir, output_dir)
    cluster_bronze(spark, source.data_dir, output_dir, buckets=24)

    def record_scanned_buckets(orders, bronze):
        bucket_counts.extend(len(get_scanned_buckets(df)) for df in bronze.values())
        return around(orders, bronze)

    monkeypatch.setattr(layers, "around", record_scanned_buckets)
    source.land(8)
    result_df = layers.stream_events_to_gold(spark, source.data_dir, output_dir)
    assert_matches_definition(result_df, "stream_events_to_gold", source.data_dir)
    assert len(bucket_counts) == 3 and 0 < max(bucket_counts) <= 8


def test_bucketed_upsert_matches_unbucketed_upsert(spark, odd_dir, output_dir):
    cluster_bronze(spark, odd_dir, output_dir, buckets=8)
    result_df, expected_df = (
        silver_incremental_upsert(spark, odd_dir, folder)
        for folder in (output_dir, None)
    )
    assert_same_rows(result_df.drop("_ingested_at"), expected_df.drop("_ingested_at"))


def test_catalog_stays_current_after_bucketing_ingest_and_compaction(
    spark, odd_dir, output_dir
):
    create_lakehouse_layers(spark, odd_dir, output_dir, prefix="bucketed_")
    cluster_bronze(spark, odd_dir, output_dir, buckets=16)
    for job in (ingest_event_backlog, compact_tables):
        job(spark, odd_dir, output_dir)
        features_df = spark.table("bucketed_gold.state_revenue_features")
        assert_matches_definition(features_df, "events_to_gold_refresh", odd_dir)


def test_empty_lakehouse_can_be_clustered(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path / "data")
    cluster_bronze(spark, data_dir, output_dir)
    assert compact_tables(spark, data_dir, output_dir) == []
    assert all(
        df.isEmpty() for df in Lakehouse(spark, data_dir, output_dir).bronze().values()
    )
