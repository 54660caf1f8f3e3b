"""Jobs that build the Silver table and report on the data repairs applied to it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, when

from moraine.functions.shapes import join_matching_names
from moraine.functions.times import seconds_between, timestamp_literal
from moraine.model import CUSTOMERS, ITEMS, ORDERS, PAYMENTS
from moraine.operators.bronze import append_to_bronze
from moraine.operators.joins import lookup_join, narrow
from moraine.operators.ordering import first_per_key
from moraine.operators.silver import (
    SILVER_COLUMNS,
    around,
    cleaned_orders,
    repair_items,
    heal_orders,
    aggregate_item_totals,
    payment_summary,
    find_affected_orders,
)
from moraine.operators.validation import get_valid_events
from moraine.plans.loading import get_last_load_time, get_new_bronze_rows
from moraine.sources.folders import scratch_folder, stage
from moraine.sources.lakehouse import BronzeTables, Lakehouse

SILVER_TABLE = "silver_cleaned_orders"
_BOOKMARK = "last load in Silver"


def silver_cleaned_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish Silver: one row per order with its customer, items and payments, corrected for schema drift."""
    lake = Lakehouse(spark, data_dir, output_dir)
    orders = rebuild_silver(lake)
    lake.commit()
    return orders


def rebuild_silver(lake: Lakehouse) -> DataFrame:
    """Fully refresh the Silver table from the current Bronze tables. The caller must commit."""
    mark_silver_current(lake)
    return lake.replace(SILVER_TABLE, cleaned_orders(lake.bronze()))


def mark_silver_current(lake: Lakehouse) -> None:
    """Advance the Silver bookmark to the latest load time. It is persisted on the next commit."""
    lake.set_note(_BOOKMARK, get_last_load_time(lake).isoformat())


def silver_incremental_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert pending events into Silver and return the inserted or updated orders.

    Also processes Bronze rows ingested since Silver was last written, but leaves writing Bronze to the load jobs.
    Only orders affected by new rows are recomputed, and only changed rows are written. If the Silver table does
    not exist, it is first built from Bronze.
    """
    lake = Lakehouse(spark, data_dir, output_dir)
    if not lake.has(SILVER_TABLE):
        rebuild_silver(lake)

    with scratch_folder(spark) as scratch:
        pending = get_new_bronze_rows(lake.read("event_files"), lake.bronze(), scratch)
        processed, unprocessed = _split_at_bookmark(lake, pending)
        affected = stage(find_affected_orders(processed[ORDERS], unprocessed), scratch)
        recomputed = cleaned_orders(
            around(affected, append_to_bronze(lake.bronze(near=affected), pending))
        )
        existing = narrow(
            lake.read(SILVER_TABLE, near=affected), affected, ["order_id"]
        )
        changes = lake.upsert(
            SILVER_TABLE, _detect_changed_rows(existing, recomputed), ["order_id"]
        )
    mark_silver_current(lake)
    lake.commit()
    return changes


def _split_at_bookmark(
    lake: Lakehouse, pending: BronzeTables
) -> tuple[BronzeTables, BronzeTables]:
    """Split Bronze into rows already processed into Silver and unprocessed rows, adding ``pending`` to the latter."""
    bronze = lake.bronze()
    bookmark = datetime.fromisoformat(lake.note(_BOOKMARK) or datetime.min.isoformat())
    if bookmark == get_last_load_time(lake):
        return bronze, pending
    is_processed = col("_ingested_at") <= timestamp_literal(bookmark)
    processed = {entity: df.filter(is_processed) for entity, df in bronze.items()}
    return processed, append_to_bronze(
        {entity: df.filter(~is_processed) for entity, df in bronze.items()}, pending
    )


def _detect_changed_rows(existing: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return new or changed rows with their ``change_type``. Updates keep the original ``_ingested_at``."""
    value_columns = [name for name in SILVER_COLUMNS if name != "_ingested_at"]
    joined = recomputed.join(
        existing.selectExpr("order_id", "struct(*) AS old"), "order_id", "left"
    )
    return joined.filter(
        " OR ".join(f"NOT {name} <=> old.{name}" for name in value_columns)
    ).selectExpr(
        *value_columns,
        "coalesce(old._ingested_at, _ingested_at) AS _ingested_at",
        "IF(old IS NULL, 'insert', 'update') AS change_type",
    )


def healed_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each item with its repaired price, price source and burst flag."""
    source = "CASE WHEN price IS NOT NULL THEN 'price' WHEN healed_price IS NULL THEN 'missing' ELSE 'rescued' END"
    return repair_items(
        Lakehouse(spark, data_dir, output_dir).read(ITEMS.bronze_table)
    ).selectExpr(
        "order_item_id",
        "order_id",
        "healed_price",
        f"{source} AS price_source",
        "freight_value",
        "is_burst",
    )


def restored_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each order with its original event time, emission delay and loyalty tier."""
    return heal_orders(
        Lakehouse(spark, data_dir, output_dir).read(ORDERS.bronze_table)
    ).select(
        "order_id",
        "event_timestamp",
        isnotnull("original_timestamp").alias("is_restored"),
        seconds_between("event_timestamp", "emitted_at").alias("delay_seconds"),
        "loyalty_tier",
    )


def order_item_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate repaired items by order ID, including orders that have not arrived and so are not in Silver."""
    return aggregate_item_totals(
        Lakehouse(spark, data_dir, output_dir)
        .read(ITEMS.bronze_table)
        .dropna(subset="order_id")
    )


def order_payment_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize payment type and installments by order ID as in Silver, including orders that have not arrived."""
    return payment_summary(
        Lakehouse(spark, data_dir, output_dir)
        .read(PAYMENTS.bronze_table)
        .dropna(subset="order_id")
    )


def late_customer_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return orders whose customer is missing from Bronze, with the address from a pending event if available."""
    lake = Lakehouse(spark, data_dir, output_dir)
    key = ["customer_id"]
    orders = (
        lake.read(ORDERS.bronze_table)
        .filter("customer_id IS NOT NULL")
        .select("order_id", *key, "_ingested_at")
    )
    unmatched = lookup_join(
        orders,
        lake.read(CUSTOMERS.bronze_table).select(*key),
        key,
        "left_anti",
        salt_by="order_id",
    )
    events = get_valid_events(lake.read("event_files"), [CUSTOMERS])
    late_customers = first_per_key(
        events.select(
            *key, "customer_state", "customer_city", "arrival_id", "landed_at"
        ),
        key,
    )
    return lookup_join(
        unmatched, late_customers, key, "left", salt_by="order_id", keyed_like=orders
    ).select(
        "order_id",
        "customer_id",
        isnotnull("arrival_id").alias("is_repaired"),
        "customer_state",
        "customer_city",
        "arrival_id",
        seconds_between("_ingested_at", "landed_at").alias("waited_seconds"),
    )


def order_assembly_lag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report how long each order's Silver row was incomplete, which entity arrived last and which are missing."""
    bronze = Lakehouse(spark, data_dir, output_dir).bronze()
    orders = bronze[ORDERS].selectExpr(
        "order_id", "customer_id", "_ingested_at AS order_at"
    )
    customers = bronze[CUSTOMERS].selectExpr(
        "customer_id", "_ingested_at AS customer_at"
    )
    joined = lookup_join(orders, customers, ["customer_id"], "left", salt_by="order_id")
    for entity in (ITEMS, PAYMENTS):
        last_loaded = (
            bronze[entity]
            .groupBy("order_id")
            .agg(F.max("_ingested_at").alias(f"{entity.name}_at"))
        )
        joined = joined.join(last_loaded, "order_id", "left")

    loaded_at = {
        name: col(f"{name}_at") for name in ("order", "customer", "items", "payments")
    }
    last_entity = coalesce(
        *(when(ts == col("settled_at"), name) for name, ts in loaded_at.items())
    )
    return joined.withColumn("settled_at", greatest(*loaded_at.values())).select(
        "order_id",
        join_matching_names(
            {name: ts.isNull() for name, ts in loaded_at.items()}
        ).alias("missing_pieces"),
        "settled_at",
        seconds_between("order_at", "settled_at").alias("lag_seconds"),
        last_entity.alias("last_piece"),
    )
