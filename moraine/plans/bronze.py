"""Inspecting and maintaining the Bronze tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    map_keys,
    size,
)

from moraine.functions.json_values import json_type, to_json_object, parse_rescued_data
from moraine.functions.shapes import join_sorted_names
from moraine.functions.times import calendar_date
from moraine.model import CUSTOMERS, ENTITIES, ITEMS, ORDERS, PAYMENTS, Entity
from moraine.operators.bronze import (
    unpivot_columns,
    rescued_values,
    union_bronze_tables,
)
from moraine.operators.joins import lookup_join
from moraine.operators.silver import RECOVERED_FIELDS, repair_items, heal_orders
from moraine.session import run_concurrently
from moraine.sources.lakehouse import Lakehouse

# Boundaries between consecutive price bands.
PRICE_BAND_BOUNDARIES = (10, 20, 50, 100, 200, 500)


def bronze_column_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every declared column per load date, so that a dropped or renamed field shows as a rising null rate."""
    null_count = count_if(isnull("value"))
    return (
        unpivot_columns(Lakehouse(spark, data_dir, output_dir).bronze())
        .groupBy(
            "entity", calendar_date("_ingested_at").alias("ingest_date"), "column_name"
        )
        .agg(
            count("*").alias("row_count"),
            null_count.alias("null_count"),
            (null_count / count("*")).alias("null_rate"),
            count_distinct("value").alias("distinct_count"),
            expr("max(IF(is_text, length(value), NULL))").alias("max_length"),
        )
    )


def rescued_field_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each rescued field with its frequency, JSON types, first and last occurrence, and whether Silver uses it."""
    bronze_df = union_bronze_tables(Lakehouse(spark, data_dir, output_dir).bronze())
    table_row_counts = broadcast(
        bronze_df.groupBy("entity").agg(count("*").alias("table_rows"))
    )
    field_stats = (
        rescued_values(bronze_df)
        .groupBy("entity", "field")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("value")).alias("null_count"),
            join_sorted_names(collect_set(expr(json_type("value")))).alias(
                "json_types"
            ),
            F.min("_ingested_at").alias("first_seen"),
            F.max("_ingested_at").alias("last_seen"),
        )
    )
    is_used = " OR ".join(
        f"entity = '{entity}' AND field IN {names}"
        for entity, names in RECOVERED_FIELDS.items()
    )
    return field_stats.join(table_row_counts, "entity").selectExpr(
        "entity",
        "field",
        "row_count",
        "null_count",
        "row_count / table_rows AS row_share",
        "json_types",
        "first_seen",
        "last_seen",
        f"{is_used} AS used_by_silver",
    )


def rescued_column_promotion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Promote the orders' loyalty tier and original timestamp from rescued data to typed columns without data loss.

    An unparseable timestamp stays in the rescued data. The result is published as ``bronze_orders_promoted``,
    alongside the Bronze table, so that consumers can migrate when they are ready.
    """
    lake = Lakehouse(spark, data_dir, output_dir)
    is_unparseable = "held IS NOT NULL AND original_timestamp IS NULL"
    keep_condition = (
        f"IF(name = 'original_timestamp', {is_unparseable}, name != 'loyalty_tier')"
    )
    remaining = expr(
        f"map_filter({parse_rescued_data()}, (name, held) -> {keep_condition})"
    )
    promoted = (
        heal_orders(lake.read(ORDERS.bronze_table))
        .withColumn("remaining", remaining)
        .withColumn(
            "_rescued_data",
            coalesce(expr(to_json_object("remaining")), "_rescued_data"),
        )
        .drop("remaining", "event_timestamp")
    )
    return lake.publish("bronze_orders_promoted", promoted).select(
        "order_id",
        "customer_id",
        "order_status",
        "emitted_at",
        "loyalty_tier",
        "original_timestamp",
        "_rescued_data",
        join_sorted_names(map_keys(expr(parse_rescued_data()))).alias(
            "remaining_fields"
        ),
    )


def bronze_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the Bronze tables into a few files per load date, and return statistics for each date written.

    The new files replace the old ones only if all four row counts match and no concurrent load has committed.
    """
    lake = Lakehouse(spark, data_dir, output_dir)
    compacted = run_concurrently(
        spark, [partial(_compact, lake, entity) for entity in ENTITIES]
    )
    lake.commit()
    return (
        union_bronze_tables(
            {
                entity: df.select("*", "_metadata.file_path")
                for entity, df in zip(ENTITIES, compacted)
            }
        )
        .groupBy("entity", calendar_date("_ingested_at").alias("ingest_date"))
        .agg(
            count("*").alias("row_count"),
            F.min("record_key").alias("min_key"),
            F.max("record_key").alias("max_key"),
            count_if(size(expr(parse_rescued_data())) > 0).alias("rescued_rows"),
            F.max("_ingested_at").alias("last_ingested_at"),
            count_distinct("file_path").alias("file_count"),
        )
    )


def _compact(lake: Lakehouse, entity: Entity) -> DataFrame:
    original = lake.read(entity.bronze_table)
    compacted = lake.replace(
        entity.bronze_table, original, dated_by="_ingested_at", sort_by=[entity.link]
    )
    expected_count = original.count()
    actual_count = compacted.count()
    if actual_count != expected_count:
        raise RuntimeError(
            f"compacting {entity.bronze_table} wrote {actual_count} rows instead of {expected_count}"
        )
    return compacted


def orphan_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the items and payments without an order, which never reach Silver, and the orders without a customer."""
    bronze = Lakehouse(spark, data_dir, output_dir).bronze()

    def find_orphans(child: Entity, parent: Entity) -> DataFrame:
        join_key = parent.key.name
        orphans = lookup_join(
            bronze[child],
            bronze[parent].select(join_key),
            [join_key],
            "left_anti",
            salt_by=child.key.name,
        )
        return orphans.withColumn("parent_key", col(join_key))

    orphans_by_entity = {
        ITEMS: repair_items(find_orphans(ITEMS, ORDERS)),
        PAYMENTS: find_orphans(PAYMENTS, ORDERS),
        ORDERS: find_orphans(ORDERS, CUSTOMERS),
    }
    return union_bronze_tables(orphans_by_entity).selectExpr(
        "entity",
        "record_key",
        "parent_key",
        "IF(parent_key IS NULL, 'null_reference', 'no_parent') AS reason",
        "healed_price AS lost_value",
        "_ingested_at",
    )


def price_distribution_shift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the total variation distance between each load date's price band distribution and the overall one."""
    items = repair_items(
        Lakehouse(spark, data_dir, output_dir).read(ITEMS.bronze_table)
    )
    band = expr(
        " + ".join(
            f"CAST(healed_price >= {boundary} AS int)"
            for boundary in PRICE_BAND_BOUNDARIES
        )
    )
    daily_band_counts = (
        items.groupBy(
            calendar_date("_ingested_at").alias("ingest_date"), band.alias("band")
        )
        .agg(count("healed_price").alias("items"), count_if("is_burst").alias("bursts"))
        .filter("items > 0")
    )
    # The windows below operate on at most seven rows per day.
    daily_share = col("items") / F.sum("items").over(Window.partitionBy("ingest_date"))
    overall_share = F.sum("items").over(Window.partitionBy("band")) / F.sum(
        "items"
    ).over(Window.partitionBy())
    # A day's positive and negative differences balance, so only the positive ones are summed. Empty bands need no row.
    return (
        daily_band_counts.withColumn(
            "excess", greatest(daily_share - overall_share, lit(0.0))
        )
        .groupBy("ingest_date")
        .agg(
            F.sum("items").alias("item_count"),
            (F.sum("bursts") / F.sum("items")).alias("burst_share"),
            F.sum("excess").alias("distance"),
        )
    )
