"""Jobs that ingest pending event files into Bronze and report on rejected and duplicate events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    isnull,
    lit,
    map_keys,
    when,
)

from moraine.functions.json_values import parse_rescued_data
from moraine.functions.shapes import case_by_entity, join_sorted_names
from moraine.model import (
    CUSTOMERS,
    ENTITIES,
    ENTITY_NAMES,
    ITEMS,
    ORDERS,
    PAYMENTS,
    Entity,
)
from moraine.operators.bronze import union_bronze_tables
from moraine.operators.events import filter_entity_files
from moraine.operators.joins import lookup_join, narrow, union_all
from moraine.operators.validation import (
    parse_and_validate_files,
    dead_letters,
    get_valid_events,
)
from moraine.plans.loading import load_files, find_unloaded_files
from moraine.sources.folders import stage
from moraine.sources.lakehouse import Lakehouse


def ingest_event_backlog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load all pending files into Bronze in one run, update the schema registry, and return per-entity metrics.

    Files are read from the ``event_files`` table, or from the top level of ``landing_dir``. Files already
    processed by an earlier run into the same ``output_dir`` are neither loaded nor versioned again.
    """
    lake = Lakehouse(spark, data_dir, output_dir)
    row_counts_df = union_all(
        df.selectExpr(f"'{entity.name}' AS entity", "count(*) AS stored")
        for entity, df in lake.bronze().items()
    )
    files_df = (
        find_unloaded_files(lake, landing_dir)
        if landing_dir
        else lake.read("event_files")
    )
    ledger_df = load_files(lake, files_df).ledger.filter(
        "outcome NOT IN ('ignored', 'unknown_entity')"
    )
    lake.commit()

    registry_df = lake.read("schema_registry").filter(col("entity").isin(ENTITY_NAMES))
    outcome = col("outcome")
    metrics_df = (
        union_all([ledger_df, row_counts_df, registry_df])
        .groupBy("entity")
        .agg(
            count(outcome).alias("files"),
            count_if(outcome == "unreadable").alias("unreadable"),
            count_if(outcome == "rejected").alias("rejected"),
            count_if(outcome == "duplicate").alias("duplicates"),
            count_if(outcome == "loaded").alias("loaded"),
            count_if(col("status") == "DRIFT").alias("drifts"),
            coalesce(F.max("version"), F.max("version_no")).alias("final_version"),
            F.max("stored").alias("rows_before"),
        )
    )
    return metrics_df.selectExpr("*", "rows_before + loaded AS rows_after")


def bronze_orders_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge pending orders into Bronze. Insert-only: a later status never overwrites the first."""
    return merge_entity(Lakehouse(spark, data_dir, output_dir), ORDERS)


def bronze_customers_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge pending customers into Bronze. Insert-only: a later address never overwrites the first."""
    return merge_entity(Lakehouse(spark, data_dir, output_dir), CUSTOMERS)


def bronze_items_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge pending items into Bronze. A renamed price field is kept as rescued data and repaired in Silver."""
    return merge_entity(Lakehouse(spark, data_dir, output_dir), ITEMS)


def bronze_payments_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge pending payments into Bronze, whether or not their order has arrived."""
    return merge_entity(Lakehouse(spark, data_dir, output_dir), PAYMENTS)


def merge_entity(lake: Lakehouse, entity: Entity) -> DataFrame:
    """Load one entity's files and return its full Bronze table, with ``rescued_fields`` and ``is_new`` added."""
    existing_df = lake.read(entity.bronze_table)
    inserted_df = load_files(
        lake, filter_entity_files(lake.read("event_files"), [entity]), [entity]
    ).added[entity]
    lake.commit()
    rescued_fields = join_sorted_names(map_keys(expr(parse_rescued_data()))).alias(
        "rescued_fields"
    )
    return union_all(
        df.select("*", rescued_fields, lit(is_new).alias("is_new"))
        for df, is_new in ((existing_df, False), (inserted_df, True))
    )


def event_dead_letters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate pending files against the Bronze types, lengths and keys, and return each failure with its reason.

    Failed files are published with their raw bodies to the ``quarantine`` table; nothing is loaded into Bronze.
    """
    lake = Lakehouse(spark, data_dir, output_dir)
    failed_df = lake.publish(
        "quarantine", dead_letters(parse_and_validate_files(lake.read("event_files")))
    )
    return failed_df.select("arrival_id", "entity", "file_name", "reason", "field")


def dead_letter_resolution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each failed file as 'stored', 'redelivered' or 'lost', using the record key in its file name."""
    lake = Lakehouse(spark, data_dir, output_dir)
    join_keys = ["entity", "named_key"]
    file_name_key_sql = (
        "get(split(left(file_name, length(file_name) - length('.json')), '_', 3), 2)"
    )
    validated_df = stage(
        parse_and_validate_files(lake.read("event_files")).selectExpr(
            "arrival_id",
            "entity",
            "reason",
            f"IF(reason IS NULL, record_key, {file_name_key_sql}) AS named_key",
        )
    )
    failed_df = validated_df.filter("reason IS NOT NULL")
    existing_df = union_bronze_tables(lake.bronze()).selectExpr(
        "entity", "record_key AS named_key", "true AS is_stored"
    )
    deliveries_df = (
        narrow(
            union_all([validated_df.filter("reason IS NULL"), existing_df]),
            failed_df,
            join_keys,
        )
        .groupBy(*join_keys)
        .agg(
            bool_or("is_stored").alias("is_stored"),
            F.min("arrival_id").alias("first_delivery"),
        )
    )
    resolution_sql = "CASE WHEN is_stored THEN 'stored' WHEN first_delivery IS NULL THEN 'lost' ELSE 'redelivered' END"
    return lookup_join(
        failed_df, deliveries_df, join_keys, "left", salt_by="arrival_id"
    ).selectExpr(
        "arrival_id",
        "entity",
        "reason",
        "named_key",
        f"{resolution_sql} AS resolution",
        "IF(is_stored, NULL, first_delivery) AS resolved_by",
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per key, how many events first-write-wins deduplication would skip and which fields conflict."""
    lake = Lakehouse(spark, data_dir)
    columns = [
        "entity",
        "record_key",
        case_by_entity(_payload_array_sql).alias("payload"),
    ]
    events_df = get_valid_events(lake.read("event_files")).select(
        *columns, "arrival_id"
    )
    existing_df = union_bronze_tables(lake.bronze()).select(*columns)

    # Each distinct payload for a key is a variant, including that of the retained row. A field conflicts if and
    # only if it differs across variants, so two aggregations can replace a join that would skew on hot keys.
    variants_df = (
        union_all([events_df, existing_df])
        .groupBy("entity", "record_key", "payload")
        .agg(
            count("arrival_id").alias("events"),
            F.min("arrival_id").alias("first_id"),
            F.max("arrival_id").alias("last_id"),
            bool_or(isnull("arrival_id")).alias("is_stored"),
        )
    )
    key_summary_df = variants_df.groupBy("entity", "record_key").agg(
        bool_or("is_stored").alias("is_stored"),
        F.sum("events").alias("events"),
        expr("min_by(events, struct(NOT is_stored, first_id))").alias(
            "agreeing_events"
        ),
        _conflicting_fields().alias("conflicting_fields"),
        F.max("last_id").alias("last_arrival_id"),
    )
    return key_summary_df.selectExpr(
        "entity",
        "record_key",
        "IF(is_stored, 'stored', 'event') AS kept_from",
        "events - IF(is_stored, 0, 1) AS skipped_events",
        "events - agreeing_events AS conflicting_events",
        "conflicting_fields",
        "last_arrival_id",
    ).filter("skipped_events > 0")


def _payload_array_sql(entity: Entity) -> str:
    """Return SQL for the payload as a string array. Numbers use their column's scale, so equal values still match."""
    return f"array({', '.join(f'CAST({name} AS string)' for name in entity.payload_names)})"


def _conflicting_fields() -> Column:
    """Return an aggregate expression listing the payload fields that differ across rows, using null-safe equality."""
    field_names = case_by_entity(lambda entity: f"array{tuple(entity.payload_names)}")

    def get_name_if_conflicting(index: int) -> Column:
        value = f"get(payload, {index})"
        return when(
            expr(
                f"min({value}) != max({value}) OR count({value}) NOT IN (0, count(*))"
            ),
            get(field_names, index),
        )

    max_field_count = max(len(entity.payload) for entity in ENTITIES)
    return join_sorted_names(
        array(*map(get_name_if_conflicting, range(max_field_count)))
    )
