"""Join the order and payment streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from moraine.functions.times import minutes_interval, seconds_between
from moraine.model import ORDERS, PAYMENTS
from moraine.operators.joins import lookup_join, union_all
from moraine.operators.validation import get_valid_events
from moraine.sources.lakehouse import Lakehouse
from moraine.streaming.runner import (
    Pace,
    append_unseen,
    get_covered_dates,
    run_file_stream,
    open_stream_lakehouse,
)

# A payment matches if it lands at most this long before or after its order.
MATCH_WINDOW_MINUTES = 60


def stream_order_payment_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Left join each order to its payments that land within an hour of it.

    An unmatched order is written immediately with null payment columns. Its first match replaces that row.
    """
    lake = open_stream_lakehouse(spark, data_dir, output_dir, "order_payment_match")
    return run_file_stream(lake, _update_matches, pace).read("order_payments")


def _update_matches(lake: Lakehouse, files: DataFrame) -> None:
    events = get_valid_events(files, [ORDERS, PAYMENTS]).select(
        "entity", "record_key", "arrival_id", "order_id", "landed_at", "payment_type"
    )
    before = lake.reopened()
    new_events = append_unseen(
        lake, "seen_events", events, ["entity", "record_key"], dated_by="landed_at"
    )
    margin = minutes_interval(MATCH_WINDOW_MINUTES)
    dates = get_covered_dates(
        new_events, col("landed_at") - margin, col("landed_at") + margin
    )

    new_order_matches = _matches(new_events, lake.read("seen_events", dates))
    unmatched_orders = _select_orders(new_events).join(
        new_order_matches.select("order_id").distinct(), "order_id", "left_anti"
    )
    changes = [new_order_matches, unmatched_orders]
    if before.has("seen_events"):
        existing_order_matches = _matches(before.read("seen_events", dates), new_events)
        tombstones = existing_order_matches.selectExpr(
            "order_id", "true AS is_deleted"
        ).distinct()
        changes += [existing_order_matches, tombstones]
    lake.upsert("order_payments", union_all(changes), ["order_id", "payment_id"])


def _select_orders(events: DataFrame) -> DataFrame:
    return events.filter(f"entity = '{ORDERS.name}'").selectExpr(
        "order_id", "landed_at AS order_landed_at"
    )


def _matches(order_events: DataFrame, payment_events: DataFrame) -> DataFrame:
    payments = payment_events.filter(f"entity = '{PAYMENTS.name}'")
    return (
        lookup_join(
            payments,
            _select_orders(order_events),
            ["order_id"],
            "inner",
            salt_by="record_key",
        )
        .filter(
            F.abs(col("landed_at") - col("order_landed_at"))
            <= minutes_interval(MATCH_WINDOW_MINUTES)
        )
        .select(
            "order_id",
            col("record_key").alias("payment_id"),
            "order_landed_at",
            "payment_type",
            seconds_between("order_landed_at", "landed_at").alias("gap_seconds"),
        )
    )
