"""Schema change analysis for pending events: versions, drift and flapping.

Every parseable event is included, even those that Bronze would reject or skip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    min_by,
    struct,
)

from moraine.functions.shapes import declared_field_names, join_sorted_names
from moraine.functions.times import calendar_date
from moraine.operators.joins import lookup_join, union_all
from moraine.operators.ordering import with_row_number
from moraine.operators.validation import get_valid_events
from moraine.operators.versions import (
    build_drift_log_entries,
    get_schema_runs,
    version_events,
)
from moraine.plans.loading import advance_registry
from moraine.sources.folders import scratch_folder, stage
from moraine.sources.lakehouse import Lakehouse


def event_schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event its entity's schema version, continuing from the stored registry, and mark it OK or DRIFT."""
    lake = Lakehouse(spark, data_dir)
    events = version_events(
        lake.read("event_files"), lake.read("schema_registry")
    ).events
    return events.select("arrival_id", "entity", "schema_hash", "version", "status")


def drift_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every schema drift since the stored registry, with its added and dropped fields and a message."""
    source_lake = Lakehouse(spark, data_dir)
    with scratch_folder(spark) as scratch:
        events = version_events(
            source_lake.read("event_files"),
            source_lake.read("schema_registry"),
            scratch=scratch,
        ).events
        return Lakehouse(spark, data_dir, output_dir).publish(
            "drift_log", build_drift_log_entries(events)
        )


def registry_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the pending events' latest schemas into the registry, so that a later run continues from it."""
    lake = Lakehouse(spark, data_dir, output_dir)
    registry = advance_registry(lake, lake.read("event_files"))
    lake.commit()
    return registry


def schema_version_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and publish the version history from the events alone, for example after losing the registry."""
    lake = Lakehouse(spark, data_dir, output_dir)
    with scratch_folder(spark) as scratch:
        history = get_schema_runs(
            version_events(lake.read("event_files"), scratch=scratch).events
        ).selectExpr(
            "* EXCEPT (before, after)",
            "after.valid_from AS valid_to",
            "after IS NULL AS is_current",
        )
        return lake.publish("schema_version_intervals", history)


def schema_shape_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each entity's distinct schemas by frequency, with the number of separate runs of each."""
    events = version_events(Lakehouse(spark, data_dir).read("event_files")).events
    schema_stats = events.groupBy("entity", "schema_hash", "field_list").agg(
        count("*").alias("event_count"),
        count_if("is_change").alias("run_count"),
        F.min("arrival_id").alias("first_arrival_id"),
        F.max("arrival_id").alias("last_arrival_id"),
    )
    # A producer that embeds ids in field names has one schema per event, too many for a single window partition.
    ranked = with_row_number(
        schema_stats, ["entity"], [desc("event_count"), "first_arrival_id"], "place"
    )
    entity_totals = broadcast(
        ranked.groupBy("entity").agg(F.sum("event_count").alias("entity_events"))
    )
    return ranked.join(entity_totals, "entity").select(
        "entity",
        "schema_hash",
        "field_list",
        "event_count",
        expr("event_count / entity_events AS event_share"),
        "run_count",
        "first_arrival_id",
        "last_arrival_id",
        (col("field_list") == join_sorted_names(declared_field_names())).alias(
            "is_declared_shape"
        ),
        expr("CAST(place AS int) AS shape_rank"),
    )


def schema_flapping_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish real schema changes from flapping, per entity and day.

    A change counts in ``novel_changes`` the first time its schema is seen, and in ``returns`` after that. ``blips``
    counts single events whose schema differs from the one shared by the previous and next events.
    """
    events = version_events(Lakehouse(spark, data_dir).read("event_files")).events
    first_occurrences = events.groupBy("entity", "schema_hash").agg(
        F.min("version").alias("version"),
        min_by("landed_at", "arrival_id").alias("landed_at"),
    )
    transient_runs = get_schema_runs(events).filter(
        "event_count = 1 AND before.schema_hash = after.schema_hash"
    )
    indicators = union_all(
        [
            events.selectExpr(
                "entity",
                "landed_at",
                "true AS is_event",
                "is_change AND version > 1 AS is_change",
            ),
            first_occurrences.selectExpr(
                "entity", "landed_at", "version > 1 AS is_novel"
            ),
            transient_runs.selectExpr(
                "entity", "valid_from AS landed_at", "true AS is_blip"
            ),
        ]
    )
    daily_counts = indicators.groupBy(
        "entity", calendar_date("landed_at").alias("landing_date")
    ).agg(
        count_if("is_event").alias("event_count"),
        count_if("is_change").alias("changes"),
        count_if("is_novel").alias("novel_changes"),
        count_if("is_blip").alias("blips"),
    )
    return daily_counts.selectExpr(
        "* EXCEPT (blips)",
        "changes - novel_changes AS returns",
        "blips",
        "changes / event_count AS change_rate",
    )


def producer_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find producers whose valid events change schema while their declared ``schema_version`` stays the same."""
    # Use a struct so that the join key is null-safe when the producer or version is null.
    release = struct("producer", "entity", "schema_version").alias("release")
    schema_stats = stage(
        get_valid_events(Lakehouse(spark, data_dir).read("event_files"))
        .groupBy(release, "schema_hash")
        .agg(count("*").alias("events"), F.min("arrival_id").alias("first_id"))
    )
    dominant_schemas = schema_stats.groupBy("release").agg(
        expr("min_by(schema_hash, struct(-events, schema_hash)) AS main_hash")
    )
    return (
        lookup_join(
            schema_stats, dominant_schemas, ["release"], "inner", salt_by="schema_hash"
        )
        .selectExpr("*", "schema_hash != main_hash AS deviates")
        .groupBy("release.producer", "release.entity", "release.schema_version")
        .agg(
            F.sum("events").alias("event_count"),
            count("*").alias("shape_count"),
            F.min("main_hash").alias("main_hash"),
            expr("sum(IF(deviates, events, 0))").alias("deviating_events"),
            expr("min(IF(deviates, first_id, NULL))").alias("first_deviation_id"),
            bool_or("deviates").alias("is_unannounced"),
        )
    )
