"""Incrementally update Silver and Gold as orders, items, payments and customers arrive in any order.

The first batch builds each table in full. Later batches process only the orders affected by their new rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from moraine.functions.money import sum_money
from moraine.model import ENTITIES, ORDERS, Entity
from moraine.operators.bronze import append_to_bronze
from moraine.operators.gold import (
    STATE_COLUMNS,
    STATE_SOURCES,
    TIER_SOURCES,
    state_features,
    tier_metrics,
)
from moraine.operators.joins import union_all
from moraine.operators.silver import (
    SILVER_COLUMNS,
    around,
    enrich_orders,
    find_affected_orders,
)
from moraine.plans.gold import STATE_TABLE, TIER_TABLE
from moraine.plans.loading import get_last_load_time, load_files, get_new_bronze_rows
from moraine.plans.silver import SILVER_TABLE, mark_silver_current
from moraine.session import run_concurrently
from moraine.sources.folders import scratch_folder, stage
from moraine.sources.lakehouse import BronzeTables, Lakehouse
from moraine.streaming.runner import Pace, run_file_stream, open_stream_lakehouse

_BOOKMARK = "last load in all layers"


def stream_events_to_gold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Run the Bronze-to-Gold pipeline as one stream, and return the per-state Gold table.

    Each batch is versioned and loaded like a backlog, then propagated to Silver and both Gold tables in a single
    commit, so readers always see consistent layers. The tables are shared with the batch jobs; if one of those
    has loaded files in the meantime, the next batch does a full refresh of Silver and Gold.
    """
    lake = Lakehouse(spark, data_dir, output_dir)
    return run_file_stream(
        lake, _load_and_update_all, pace, f"{lake.output_dir}/_checkpoint_of_layers"
    ).read(STATE_TABLE)


def stream_silver_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the Silver table, enriching orders with customers, items and payments however late they arrive."""
    lake = open_stream_lakehouse(spark, data_dir, output_dir, "silver_orders")
    return run_file_stream(
        lake, partial(_append_bronze_and_update, ENTITIES, _update_silver), pace
    ).read(SILVER_TABLE)


def stream_gold_loyalty_tiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain order counts and revenue per loyalty tier, counting each order and item once."""
    lake = open_stream_lakehouse(spark, data_dir, output_dir, "gold_loyalty_tiers")
    return run_file_stream(
        lake,
        partial(_append_bronze_and_update, TIER_SOURCES, _update_tier_metrics),
        pace,
    ).read(TIER_TABLE)


def stream_gold_state_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the per-state Gold table, reassigning an order to its state when the customer record arrives late."""
    lake = open_stream_lakehouse(spark, data_dir, output_dir, "gold_state_features")
    return run_file_stream(
        lake,
        partial(_append_bronze_and_update, STATE_SOURCES, _update_state_features),
        pace,
    ).read(STATE_TABLE)


class _BatchChanges:
    """One batch's changes to the Silver orders. ``before`` is the lakehouse snapshot from before the batch."""

    def __init__(
        self,
        before: Lakehouse,
        added: BronzeTables,
        scratch: str,
        layers_in_sync: bool = True,
    ):
        self._follows_last = layers_in_sync
        self._before = before
        self._added = added
        self._scratch = scratch

    def can_update(self, lake: Lakehouse, table: str) -> bool:
        """Return whether the table exists and reflects exactly the data loaded before this batch."""
        return self._follows_last and lake.has_written(table)

    @cached_property
    def all_orders(self) -> DataFrame:
        return enrich_orders(
            append_to_bronze(self._before.bronze(list(self._added)), self._added)
        )

    @cached_property
    def touched_before(self) -> DataFrame:
        return enrich_orders(
            self._nearby | {ORDERS: self._touched.filter("NOT is_new")}
        )

    @cached_property
    def touched_now(self) -> DataFrame:
        return stage(
            enrich_orders(
                append_to_bronze(self._nearby, self._added) | {ORDERS: self._touched}
            ),
            self._scratch,
        )

    @cached_property
    def _nearby(self) -> BronzeTables:
        """The existing customers, items and payments of the affected orders, materialized once for reuse."""
        related_entities = [entity for entity in self._added if entity != ORDERS]
        related_tables = around(
            self._touched, self._before.bronze(related_entities, near=self._touched)
        )
        staging_tasks = [
            partial(stage, df, self._scratch) for df in related_tables.values()
        ]
        return dict(
            zip(
                related_tables,
                run_concurrently(self._touched.sparkSession, staging_tasks),
            )
        )

    @cached_property
    def _touched(self) -> DataFrame:
        return stage(
            find_affected_orders(self._before.read(ORDERS.bronze_table), self._added),
            self._scratch,
        )


def _append_bronze_and_update(
    entities: Sequence[Entity],
    update: Callable[[Lakehouse, _BatchChanges], None],
    lake: Lakehouse,
    files: DataFrame,
) -> None:
    before = lake.reopened()
    with scratch_folder(lake.spark) as scratch:
        new_rows = get_new_bronze_rows(files, lake.bronze(entities), scratch)
        append_tasks = [
            partial(
                lake.append,
                entity.bronze_table,
                new_rows[entity],
                sort_by=[entity.link],
            )
            for entity in new_rows
        ]
        added = run_concurrently(lake.spark, append_tasks)
        update(lake, _BatchChanges(before, dict(zip(entities, added)), scratch))


def _load_and_update_all(lake: Lakehouse, files: DataFrame) -> None:
    before = lake.reopened()
    layers_in_sync = lake.note(_BOOKMARK) == get_last_load_time(lake).isoformat()
    with scratch_folder(lake.spark) as scratch:
        changes = _BatchChanges(
            before, load_files(lake, files).added, scratch, layers_in_sync
        )
        _update_silver(lake, changes)
        # On a full build, derive Gold from the Silver table just written to avoid joining Bronze again.
        changes.all_orders = lake.read(SILVER_TABLE)
        _update_state_features(lake, changes)
        _update_tier_metrics(lake, changes)
    lake.set_note(_BOOKMARK, get_last_load_time(lake).isoformat())
    mark_silver_current(lake)


def _update_silver(lake: Lakehouse, growth: _BatchChanges) -> None:
    if growth.can_update(lake, SILVER_TABLE):
        lake.upsert(
            SILVER_TABLE, growth.touched_now.selectExpr(*SILVER_COLUMNS), ["order_id"]
        )
    else:
        lake.replace(SILVER_TABLE, growth.all_orders.selectExpr(*SILVER_COLUMNS))


def _update_tier_metrics(lake: Lakehouse, growth: _BatchChanges) -> None:
    """Retract the affected orders' previous contributions to the tier totals, and add their current ones."""
    if not growth.can_update(lake, TIER_TABLE):
        lake.replace(TIER_TABLE, tier_metrics(growth.all_orders))
        return
    retractions = _negate_measures(
        tier_metrics(growth.touched_before), "tier", ["order_count", "total_revenue"]
    )
    partial_totals = union_all(
        [lake.read(TIER_TABLE), retractions, tier_metrics(growth.touched_now)]
    )
    agg_exprs = (
        F.sum("order_count").alias("order_count"),
        sum_money("total_revenue").alias("total_revenue"),
    )
    lake.replace(TIER_TABLE, partial_totals.groupBy("tier").agg(*agg_exprs))


def _update_state_features(lake: Lakehouse, growth: _BatchChanges) -> None:
    """Update the per-state totals like :func:`_update_tier_metrics`, except that a max timestamp cannot be retracted.

    Only the null state can lose orders, so ``stateless_orders`` stores its orders' timestamps to recompute the max.
    """
    if not growth.can_update(lake, STATE_TABLE):
        null_state_orders = growth.all_orders.filter("customer_state IS NULL").select(
            "order_id", "event_timestamp"
        )
        tables = {
            STATE_TABLE: state_features(growth.all_orders),
            "stateless_orders": null_state_orders,
        }
        run_concurrently(
            lake.spark, [partial(lake.replace, name, df) for name, df in tables.items()]
        )
        return

    null_state_changes = growth.touched_now.filter(
        "customer_state IS NULL OR NOT is_new"
    ).selectExpr(
        "order_id", "event_timestamp", "customer_state IS NOT NULL AS is_deleted"
    )
    lake.upsert("stateless_orders", null_state_changes, ["order_id"])
    null_state_latest = (
        lake.read("stateless_orders").agg(F.max("event_timestamp")).scalar()
    )
    latest_activity = when(isnull("customer_state"), null_state_latest).otherwise(
        col("latest_ever")
    )

    additive_measures = ["total_orders", "total_revenue", "suspicious_burst_count"]
    retractions = _negate_measures(
        state_features(growth.touched_before), "customer_state", additive_measures
    )
    state_totals = (
        union_all(
            [lake.read(STATE_TABLE), retractions, state_features(growth.touched_now)]
        )
        .groupBy("customer_state")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            sum_money("total_revenue").alias("total_revenue"),
            F.sum("suspicious_burst_count").alias("suspicious_burst_count"),
            F.max("latest_activity_at").alias("latest_ever"),
        )
        .filter("total_orders > 0")
    )
    lake.replace(
        STATE_TABLE,
        state_totals.withColumn("latest_activity_at", latest_activity).selectExpr(
            *STATE_COLUMNS
        ),
    )


def _negate_measures(totals: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    return totals.selectExpr(key, *(f"-{name} AS {name}" for name in measures))
