"""Tests that the operators for hot keys and large groups match standard Spark results and balance partitions."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, row_number, spark_partition_id, struct

from moraine.operators.joins import grid_join, find_hot_keys, lookup_join, narrow
from moraine.operators.ordering import (
    arrival_block,
    first_per_key,
    with_row_number,
    find_value_changes,
)
from moraine.plans.fields import score_renames
from moraine.session import overridden
from tests.support import assert_same_rows

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows have key 0 and a third have a null key."""
    return spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def dimension(spark):
    return spark.range(0, 6000, 2).selectExpr("id AS key", "-id AS detail")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, facts, dimension, how):
    with overridden(spark, NO_BROADCAST_SETTINGS):
        assert_same_rows(
            lookup_join(facts, dimension, ["key"], how, salt_by="id"),
            facts.join(dimension, "key", how),
        )


def test_salted_lookup_balances_partitions(spark, facts, dimension):
    with overridden(
        spark,
        {
            **NO_BROADCAST_SETTINGS,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        partition_sizes_df = (
            lookup_join(facts, dimension, ["key"], "left", salt_by="id")
            .groupBy(spark_partition_id())
            .count()
        )
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 6000 / 8


def test_grid_join_salts_hot_key_on_both_sides(spark):
    left_df, right_df = (
        spark.range(300).selectExpr(f"id AS {side}", "IF(id < 200, 0, id) AS key")
        for side in "ab"
    )
    with overridden(
        spark,
        {
            **NO_BROADCAST_SETTINGS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        hot_keys = find_hot_keys(left_df, ["key"])
        joined_df = grid_join(
            left_df, right_df, ["key"], hot=(hot_keys, hot_keys), salt_by=("a", "b")
        )
        assert_same_rows(joined_df, left_df.join(right_df, "key"))
        assert (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 200 * 200 / 5
        )


@pytest.mark.parametrize("thresholds", [{}, NO_BROADCAST_SETTINGS])
def test_key_filtering_is_independent_of_broadcast_threshold(spark, thresholds):
    with overridden(spark, thresholds):
        assert_same_rows(
            narrow(spark.range(5000), spark.range(3), ["id"]), spark.range(3)
        )


def test_skewed_rename_candidates_are_ranked_in_balanced_partitions(spark):
    field_names_expr = "array('customer_id', 'emitted_at', 'order_id', 'schema_version', format_string('x%04d', id))"
    events_df = spark.range(2000).selectExpr(
        "'orders' AS entity", f"{field_names_expr} AS field_names"
    )
    with overridden(
        spark,
        {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.enabled": "false"},
    ):
        rows = (
            score_renames(events_df)
            .select("candidate_field", "candidate_rank", spark_partition_id())
            .collect()
        )
    assert sorted(row[:2] for row in rows) == [
        (f"x{n:04d}", n + 1) for n in range(2000)
    ]
    assert max(Counter(row[2] for row in rows).values()) < 2000 / 2


def test_first_per_key_preserves_nulls(spark):
    df = spark.createDataFrame(
        [("a", 2, "late"), ("a", 1, None), (None, 3, "x")],
        "key string, arrival_id int, value string",
    )
    assert_same_rows(first_per_key(df, ["key"]), [("a", 1, None), (None, 3, "x")])


@pytest.mark.parametrize("thresholds", [{}, NO_BROADCAST_SETTINGS])
def test_arrival_blocks_are_balanced_and_ordered_with_sparse_ids(spark, thresholds):
    files_df = spark.range(8000).selectExpr(
        "IF(id < 7000, id - 100, 9223372036854775807 - id * 1000000) AS arrival_id"
    )
    with overridden(spark, thresholds):
        block_col = arrival_block(files_df)
    block_stats_df = files_df.groupBy(block_col.alias("block")).agg(
        count("*"), F.min("arrival_id"), F.max("arrival_id")
    )
    _, sizes, min_ids, max_ids = zip(*sorted(block_stats_df.collect()))
    assert max(sizes) < 2 * 8000 / len(sizes) and len(sizes) >= 8
    assert all(
        max_id < next_min_id for max_id, next_min_id in zip(max_ids, min_ids[1:])
    )


def test_find_value_changes_matches_lag_window(spark):
    rng = random.Random(3)
    rows = [
        (arrival_id, rng.choice("aaaaaaaabc"), rng.choice("xxxy"), arrival_id // 7)
        for arrival_id in range(400)
    ]
    df = spark.createDataFrame(
        rows, "arrival_id bigint, name string, value string, block int"
    )
    previous_col = lag(struct("arrival_id", "value")).over(
        Window.partitionBy("name").orderBy("arrival_id")
    )
    expected_df = df.withColumn("previous", previous_col).filter(
        "previous.value != value"
    )
    assert_same_rows(find_value_changes(df, ["name"], "value"), expected_df)


def test_range_partitioned_row_number_matches_window_function(spark):
    df = spark.range(3000).selectExpr("hash(id) AS value", "least(id % 10, 2) AS name")
    expected_df = df.withColumn(
        "place", row_number().over(Window.partitionBy("name").orderBy("value"))
    )
    with overridden(
        spark,
        {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_same_rows(with_row_number(df, ["name"], ["value"], "place"), expected_df)
