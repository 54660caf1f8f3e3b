"""Tests that batches too large to broadcast do not cause a full shuffle of the stored table."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession

from moraine.model import CUSTOMERS, ITEMS, ORDERS
from moraine.operators import joins, sizing
from moraine.operators.bronze import find_first_writes
from moraine.operators.graph import shortest_distances
from moraine.operators.joins import sparse_left_join, sparse_anti_join, narrow
from moraine.operators.silver import around, find_affected_orders
from moraine.plans.loading import advance_registry, load_files
from moraine.session import overridden
from moraine.sources.folders import stage
from moraine.sources.lakehouse import Lakehouse
from tests.support import assert_same_rows

STORED_ROW_COUNT = 50_000
FILES, NOTE_BYTES = 2000, 1024


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def items(spark):
    id_exprs = ("md5(string(id)) AS order_item_id", "md5(string(id DIV 2)) AS order_id")
    return stage(spark.range(STORED_ROW_COUNT).selectExpr(*id_exprs))


@pytest.fixture(scope="module")
def files(spark):
    """Generate customer events with a long, incompressible note. One in 50 duplicates the previous key."""
    note_expr = f"array_join(transform(sequence(1, {NOTE_BYTES // 32}), part -> md5(id || '/' || part)), '')"
    return stage(
        spark.range(FILES).selectExpr(
            "2 * id AS arrival_id",
            "'customers_' || id || '.json' AS file_name",
            "TIMESTAMP_NTZ '2025-03-29 00:00:00' AS landed_at",
            "'checkout' AS producer",
            f"to_json(struct(string(IF(id % 50 = 1, id - 1, id)) AS customer_id, {note_expr} AS note)) AS body",
        )
    )


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action and return the metrics of all its stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    action()
    sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long session, the status store evicts skipped stages first. They ran no tasks, so they are safe to omit.
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def count_shuffled_rows(df: DataFrame) -> int:
    """Evaluate the DataFrame and return the total shuffle records written across all stages."""
    stages = collect_stage_metrics(
        df.sparkSession, df.write.format("noop").mode("overwrite").save
    )
    return sum(metrics.shuffleWriteRecords() for metrics in stages)


def test_find_first_writes_shuffles_only_batch_keys(spark, items):
    validated_df = spark.range(
        STORED_ROW_COUNT - 100, STORED_ROW_COUNT + 100
    ).selectExpr(
        "id AS arrival_id",
        "'items' AS entity",
        "md5(string(id)) AS record_key",
        "'event' AS route",
        "NULL AS reason",
    )
    first_writes_df = find_first_writes(
        validated_df, {ITEMS: items, ORDERS: items.select("order_id")}
    )
    assert_same_rows(
        first_writes_df,
        [("items", i) for i in range(STORED_ROW_COUNT, STORED_ROW_COUNT + 100)],
    )
    assert 0 < count_shuffled_rows(first_writes_df) < STORED_ROW_COUNT / 20


def test_shuffles_only_orders_affected_by_late_rows(spark, items):
    orders_df = items.toDF("order_id", "customer_id")
    late_df = spark.range(1000, 1100).selectExpr("md5(string(id)) AS id")
    new_rows = {
        ORDERS: orders_df.limit(0),
        ITEMS: late_df.toDF("order_id"),
        CUSTOMERS: late_df.toDF("customer_id"),
    }
    affected_df = find_affected_orders(orders_df, new_rows)
    assert affected_df.count() == 300
    assert 0 < count_shuffled_rows(affected_df) < STORED_ROW_COUNT / 20


def test_shuffles_only_items_of_affected_orders(spark, items):
    matched_df = around(
        spark.range(100).selectExpr("md5(string(id)) AS order_id"), {ITEMS: items}
    )[ITEMS]
    assert matched_df.count() == 200
    assert 0 < count_shuffled_rows(matched_df) < STORED_ROW_COUNT / 20


def test_merge_on_read_shuffles_only_changed_rows(spark, output_dir):
    lake = Lakehouse(spark, None, output_dir)
    lake.replace(
        "counts",
        spark.range(STORED_ROW_COUNT).selectExpr("nullif(id, 0) AS key", "0 AS count"),
    )
    lake.upsert(
        "counts",
        spark.range(-50, 50).selectExpr("nullif(id, 0) AS key", "1 AS count"),
        ["key"],
    )
    assert lake.read("counts").selectExpr("count(*)", "sum(count)").first() == (
        STORED_ROW_COUNT + 50,
        100,
    )
    assert 0 < count_shuffled_rows(lake.read("counts")) < STORED_ROW_COUNT / 20


@pytest.mark.parametrize(
    "words", [1, joins.BLOOM_WORDS], ids=["full filter", "sparse filter"]
)
def test_bloom_filtered_joins_are_exact_with_nulls_duplicates_and_mixed_types(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "BLOOM_WORDS", words)
    rows = [(number, name) for number in (None, *range(200), 3) for name in ("a", None)]
    keys = [*rows[::3], *rows[:4], (2**40, "a")]
    df = spark.createDataFrame(rows, "number int, name string")
    keys_df = spark.createDataFrame(keys, "number long, name string")
    assert_same_rows(
        narrow(df, keys_df, df.columns),
        [row for row in rows if row in keys and None not in row],
    )
    assert_same_rows(
        sparse_anti_join(df, keys_df, df.columns),
        [row for row in rows if row not in keys],
    )


def test_graph_search_shuffles_only_candidate_edges(spark):
    edges_df = (
        spark.range(STORED_ROW_COUNT)
        .filter("id % 7 < 6")
        .selectExpr("id AS source", "id + 1 AS target")
    )
    start_df = spark.range(1).toDF("node")
    expected = [(node, node) for node in range(7)]
    stages = collect_stage_metrics(
        spark,
        lambda: assert_same_rows(shortest_distances(edges_df, start_df), expected),
    )
    assert (
        0
        < sum(metrics.shuffleWriteRecords() for metrics in stages)
        < STORED_ROW_COUNT / 20
    )


def test_load_shuffles_events_once_and_checks_ledger_once(
    spark, files, output_dir, monkeypatch
):
    # Simulate a large batch by disabling the initial repartition across cores, which only small batches get.
    monkeypatch.setattr(sizing, "SPREAD_BELOW_BYTES_PER_CORE", 0)
    lake = Lakehouse(spark, None, output_dir)
    stages = collect_stage_metrics(spark, lambda: load_files(lake, files, [CUSTOMERS]))
    expected_outcomes = [
        (2 * i, "duplicate" if i % 50 == 1 else "loaded") for i in range(FILES)
    ]
    assert_same_rows(
        lake.read("file_ledger").select("arrival_id", "outcome"), expected_outcomes
    )
    assert lake.read(CUSTOMERS.bronze_table).count() == FILES - FILES // 50
    assert (
        FILES * NOTE_BYTES / 2
        < sum(metrics.shuffleWriteBytes() for metrics in stages)
        < 1.6 * FILES * NOTE_BYTES
    )

    stages = collect_stage_metrics(spark, lambda: advance_registry(lake, files))
    assert lake.read("versioned_files").isEmpty()
    assert FILES < sum(metrics.shuffleWriteRecords() for metrics in stages) < 4 * FILES
    assert (
        sum(metrics.shuffleWriteBytes() for metrics in stages) < FILES * NOTE_BYTES / 4
    )


def test_finds_files_missing_from_ledger_regardless_of_arrival_order(
    spark, files, output_dir
):
    lake = Lakehouse(spark, None, output_dir)
    lake.append("file_ledger", files.select("arrival_id", "file_name"))
    new_files = [
        (-1, "a.txt"),
        (2, "b.txt"),
        (3, "c.txt"),
        (3, "c.txt"),
        (4, None),
        (None, "d.txt"),
        (2**40, "e.txt"),
    ]
    new_files_df = spark.createDataFrame(new_files, "arrival_id long, file_name string")
    advance_registry(lake, files.unionByName(new_files_df, allowMissingColumns=True))
    assert_same_rows(lake.read("versioned_files"), new_files)


@pytest.mark.parametrize(
    "words", [1, joins.BLOOM_WORDS], ids=["full filter", "sparse filter"]
)
def test_sparse_left_join_returns_each_left_row_once(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "BLOOM_WORDS", words)
    left_keys = [None, *range(200), 3]
    right_keys = [None, *range(0, 300, 3)]
    left_df = spark.createDataFrame([(key,) for key in left_keys], "number int")
    right_df = spark.createDataFrame(
        [(key, "seen") for key in right_keys], "number long, note string"
    )
    expected = [(key, "seen" if key in right_keys else None) for key in left_keys]
    assert_same_rows(sparse_left_join(left_df, right_df, ["number"]), expected)
