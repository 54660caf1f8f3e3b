"""Inspect pending event files without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, expr, map_keys

from moraine.functions.json_values import to_json_text, json_type, plain_text
from moraine.functions.shapes import (
    case_by_entity,
    missing_field_names,
    join_sorted_names,
    undeclared_fields,
    undeclared_field_names,
)
from moraine.functions.values import as_number, as_text
from moraine.operators.events import read_events, route_files, route_messages
from moraine.sources.lakehouse import Lakehouse


def event_routing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route each file to its entity or drop it, and publish ``file_routes`` and the ``dropped_files`` counts."""
    lake = Lakehouse(spark, data_dir, output_dir)
    routes = route_files(lake.read("event_files")).selectExpr(
        "arrival_id", "entity", "route", "array_size(map_keys(fields)) AS field_count"
    )
    written = lake.replace("file_routes", routes)
    lake.publish(
        "dropped_files", written.filter("route != 'event'").groupBy("route").count()
    )
    return written


def count_topic_deliveries(messages: DataFrame) -> DataFrame:
    """Route ``(topic, value)`` messages by topic name and count the routing outcomes per topic."""
    route = col("route")
    return (
        route_messages(messages)
        .groupBy("topic", "entity")
        .agg(
            count("*").alias("messages"),
            count_if(route == "event").alias("routed"),
            count_if(route == "unreadable").alias("unreadable"),
            count_if(route == "unknown_entity").alias("dropped"),
        )
    )


def event_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each event's field names, schema fingerprint, and missing or undeclared fields."""
    return read_events(Lakehouse(spark, data_dir).read("event_files")).select(
        "arrival_id",
        "entity",
        "field_list",
        "schema_hash",
        join_sorted_names(missing_field_names()).alias("missing_fields"),
        join_sorted_names(undeclared_field_names()).alias("unknown_fields"),
    )


def event_rescued_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the data a load would rescue: each event's undeclared fields with their JSON types and values."""
    events = read_events(Lakehouse(spark, data_dir).read("event_files"))
    rescued = events.select(
        "arrival_id", "entity", explode(undeclared_fields()).alias("field", "value")
    )
    return rescued.selectExpr("*", f"{json_type('value')} AS json_type").selectExpr(
        "arrival_id",
        "field",
        "entity",
        "json_type",
        f"IF(json_type IN ('string', 'boolean'), {plain_text('value')}, NULL) AS text_value",
        f"IF(json_type = 'number', {as_number('value', 'decimal(38,6)')}, NULL) AS number_value",
        f"{to_json_text('value')} AS json_value",
    )


def event_records_unpacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode event files into records with their keys and fields. A load keeps only the first record per file."""
    events = read_events(Lakehouse(spark, data_dir).read("event_files"))
    records = events.selectExpr(
        "arrival_id",
        "entity",
        "size(records) AS record_count",
        "posexplode(records) AS (place, record)",
    )
    return records.withColumn(
        "sent_key", case_by_entity(lambda entity: f"record.{entity.key.name}")
    ).select(
        "arrival_id",
        expr("place + 1 AS record_no"),
        "entity",
        "record_count",
        expr(as_text("sent_key")).alias("record_key"),
        join_sorted_names(map_keys("record")).alias("field_list"),
    )
