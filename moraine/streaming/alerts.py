"""Streaming jobs that alert on schema changes as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, broadcast, col, explode

from moraine.functions.json_values import json_type
from moraine.functions.shapes import declared_field_names, undeclared_fields
from moraine.model import ENTITY_NAMES
from moraine.operators.events import read_events
from moraine.operators.versions import drifts, version_events
from moraine.session import run_concurrently
from moraine.sources.folders import scratch_folder
from moraine.sources.lakehouse import Lakehouse
from moraine.streaming.runner import (
    Pace,
    append_unseen,
    run_file_stream,
    open_stream_lakehouse,
)


def stream_drift_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Emit one alert per schema drift.

    The schema registry persists each entity's schema and version across batches and restarts.
    """
    lake = open_stream_lakehouse(spark, data_dir, output_dir, "drift_alerts")
    return run_file_stream(lake, _append_drift_alerts, pace).read("drift_alerts")


def _append_drift_alerts(lake: Lakehouse, files: DataFrame) -> None:
    with scratch_folder(lake.spark) as scratch:
        events, registry = version_events(
            files, lake.read("schema_registry"), ["producer", "file_name"], scratch
        )
        alerts = drifts(events).select(
            *(
                "arrival_id",
                "entity",
                "version",
                "producer",
                "file_name",
                "added",
                "dropped",
            ),
            arrays_overlap("dropped_names", declared_field_names()).alias(
                "drops_declared"
            ),
        )
        run_concurrently(
            lake.spark,
            [
                lambda: lake.append("drift_alerts", alerts),
                lambda: lake.replace("schema_registry", registry),
            ],
        )


def stream_new_field_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Emit an alert for each field that is neither declared nor in the stored schema registry.

    A field is reported only once per entity, even if it disappears and reappears.
    """
    lake = open_stream_lakehouse(spark, data_dir, output_dir, "new_field_alerts")
    return run_file_stream(lake, _append_new_field_alerts, pace).read(
        "new_field_alerts"
    )


def _append_new_field_alerts(lake: Lakehouse, files: DataFrame) -> None:
    # Safe to broadcast: the registry has one row per entity, so this is at most four rows.
    registry = lake.read("schema_registry").filter(col("entity").isin(ENTITY_NAMES))
    new_field_occurrences = (
        read_events(files)
        .select(
            "entity",
            "arrival_id",
            "landed_at",
            "producer",
            explode(undeclared_fields()).alias("field", "value"),
        )
        .join(broadcast(registry), "entity", "left")
        .filter("array_contains(field_names, field) IS NOT TRUE")
        .selectExpr(
            "entity",
            "field",
            "arrival_id",
            "landed_at",
            "producer",
            f"{json_type('value')} AS json_type",
        )
    )
    append_unseen(lake, "new_field_alerts", new_field_occurrences, ["entity", "field"])
