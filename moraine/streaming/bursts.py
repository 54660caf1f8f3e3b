"""Detect bot bursts in the item stream by event time. Items are deduplicated, and late items are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    when,
    window,
)

from moraine.functions.money import sum_money
from moraine.functions.times import minutes_interval
from moraine.model import ITEMS
from moraine.operators.joins import lookup_join, narrow, union_all
from moraine.operators.silver import heal_item_events
from moraine.operators.validation import get_valid_events
from moraine.sources.folders import scratch_folder, stage
from moraine.sources.lakehouse import Lakehouse
from moraine.streaming.runner import (
    Pace,
    append_unseen,
    get_covered_dates,
    run_file_stream,
    open_stream_lakehouse,
)

WINDOW_LENGTH = "10 minutes"
WINDOW_SLIDE = "5 minutes"

# Session gap: an episode ends when a producer sends no burst items for longer than this.
EPISODE_GAP_MINUTES = 5


def stream_burst_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain item counts, order counts and value for each ten-minute sliding window that contains burst items."""
    lake = open_stream_lakehouse(spark, data_dir, output_dir, "burst_windows")
    return run_file_stream(lake, _update_windows, pace).read("burst_windows")


def stream_burst_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Sessionize each producer's burst items into attack episodes. A late item may merge two episodes."""
    lake = open_stream_lakehouse(spark, data_dir, output_dir, "burst_episodes")
    return run_file_stream(lake, _update_episodes, pace).read("burst_episodes")


def _append_unseen_items(lake: Lakehouse, files: DataFrame) -> DataFrame:
    """Deduplicate the batch's items, append the new ones to ``seen_items`` and return them."""
    items = heal_item_events(get_valid_events(files, [ITEMS])).select(
        "order_item_id",
        "arrival_id",
        "producer",
        "order_id",
        "emitted_at",
        "healed_price",
        "is_burst",
    )
    return append_unseen(
        lake, "seen_items", items, ["order_item_id"], dated_by="emitted_at"
    )


def _update_windows(lake: Lakehouse, files: DataFrame) -> None:
    def assign_windows(items: DataFrame) -> DataFrame:
        return items.withColumn(
            "window_start", window("emitted_at", WINDOW_LENGTH, WINDOW_SLIDE)["start"]
        )

    new_items = _append_unseen_items(lake, files)
    margin = expr(f"INTERVAL {WINDOW_LENGTH}")
    candidate_items = lake.read(
        "seen_items",
        get_covered_dates(
            new_items, col("emitted_at") - margin, col("emitted_at") + margin
        ),
    )
    affected_windows = assign_windows(new_items).select("window_start").distinct()
    is_burst = col("is_burst")
    windows = (
        narrow(assign_windows(candidate_items), affected_windows, ["window_start"])
        .groupBy("window_start")
        .agg(
            count("*").alias("item_count"),
            count_if(is_burst).alias("burst_items"),
            count_distinct(when(is_burst, col("order_id"))).alias("burst_orders"),
            sum_money("healed_price", is_burst).alias("burst_value"),
        )
    )
    lake.upsert("burst_windows", windows.filter("burst_items > 0"), ["window_start"])


def _update_episodes(lake: Lakehouse, files: DataFrame) -> None:
    """Merge the batch's items into the existing episodes, and recompute the episodes that gain an item.

    Items in the same time slot always share an episode, because a slot is as long as the session gap. Sessionizing
    slots instead of items limits skew: a producer that sends a third of all items has only twelve rows an hour to sort.
    """
    intervals = (
        _select_burst_items(_append_unseen_items(lake, files))
        .groupBy("cell")
        .agg(
            F.min("emitted_at").alias("first_at"), F.max("emitted_at").alias("last_at")
        )
        .selectExpr("cell.producer", "first_at", "last_at", "true AS is_new")
    )
    if lake.has("burst_episodes"):
        intervals = intervals.union(
            lake.read("burst_episodes").selectExpr(
                "producer", "episode_start", "episode_end", "false"
            )
        )

    with scratch_folder(lake.spark) as scratch:
        sessionized = stage(_with_episode_start(intervals), scratch)
        changed_episodes = _recompute_changed_episodes(lake, sessionized)
        tombstones = sessionized.filter(
            "NOT is_new AND first_at != episode_start"
        ).selectExpr("producer", "first_at AS episode_start", "true AS is_deleted")
        lake.upsert(
            "burst_episodes",
            union_all([changed_episodes, tombstones]),
            ["producer", "episode_start"],
        )


def _select_burst_items(items: DataFrame) -> DataFrame:
    """Return burst items with a ``cell`` join key of producer and slot. The struct makes the join null-safe."""
    burst_items = items.filter("is_burst AND emitted_at IS NOT NULL")
    return burst_items.selectExpr(
        "*", f"struct(producer, {_time_slot_sql('emitted_at')} AS slot) AS cell"
    )


def _recompute_changed_episodes(lake: Lakehouse, sessionized: DataFrame) -> DataFrame:
    episodes = (
        sessionized.groupBy("producer", "episode_start")
        .agg(
            F.max("last_at").alias("episode_end"), bool_or("is_new").alias("is_changed")
        )
        .filter("is_changed")
    )
    slots = episodes.selectExpr(
        "*",
        f"explode(sequence({_time_slot_sql('episode_start')}, {_time_slot_sql('episode_end')})) AS slot",
    )
    episode_lookup = slots.selectExpr(
        "struct(producer, slot) AS cell", "episode_start", "episode_end"
    )
    candidate_items = lake.read(
        "seen_items",
        get_covered_dates(episodes, col("episode_start"), col("episode_end")),
    )
    return (
        lookup_join(
            _select_burst_items(candidate_items),
            episode_lookup,
            ["cell"],
            "inner",
            salt_by="order_item_id",
        )
        .groupBy("producer", "episode_start", "episode_end")
        .agg(
            count("*").alias("item_count"),
            count_distinct("order_id").alias("order_count"),
            sum_money("healed_price").alias("total_value"),
        )
    )


def _with_episode_start(intervals: DataFrame) -> DataFrame:
    """Add ``episode_start``, grouping each producer's intervals that overlap or are at most the session gap apart."""
    producer_window = Window.partitionBy("producer").orderBy("first_at", "is_new")
    max_previous_end = F.max("last_at").over(
        producer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_episode = col("first_at") <= max_previous_end + minutes_interval(
        EPISODE_GAP_MINUTES
    )
    with_boundaries = intervals.withColumn(
        "opens_at", when(continues_episode, None).otherwise(col("first_at"))
    )
    return with_boundaries.withColumn(
        "episode_start", F.max("opens_at").over(producer_window)
    ).drop("opens_at")


def _time_slot_sql(timestamp_col: str) -> str:
    return f"CAST({timestamp_col} - TIMESTAMP_NTZ '0000-01-01' AS bigint) DIV {60 * EPISODE_GAP_MINUTES}"
