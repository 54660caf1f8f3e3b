"""Streaming ingestion into Bronze, and ingestion health metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, size

from moraine.functions.shapes import missing_field_names, undeclared_field_names
from moraine.functions.times import minutes_interval, time_bucket_start
from moraine.operators.sizing import repartition_if_small
from moraine.operators.validation import parse_and_validate_files
from moraine.plans.loading import load_files
from moraine.sources.lakehouse import Lakehouse
from moraine.sources.landing import stream_event_files
from moraine.streaming.runner import (
    Pace,
    run_file_stream,
    run_aggregate_stream,
    open_stream_lakehouse,
)

# A delivery counts as late if it lands more than this long after it was emitted.
LATE_AFTER_MINUTES = 60

# This many state store partitions are enough for the hourly counts, regardless of cluster size.
HEALTH_STATE_PARTITIONS = 4


def ingest_event_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    landing_dir: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Load files into Bronze as they arrive, and return the outcome of every file processed so far.

    The files come from the ``event_files`` table, or from the top level of ``landing_dir``. Each micro-batch uses
    the same code path and tables as a backlog load: see :func:`moraine.plans.loading.load_files`.
    """
    lake = Lakehouse(spark, data_dir, output_dir)
    ledger = run_file_stream(lake, load_files, pace, checkpoint_dir, landing_dir).read(
        "file_ledger"
    )
    return ledger.selectExpr(
        "arrival_id",
        "outcome",
        "IF(version IS NULL, NULL, entity) AS entity",
        "record_key",
        "version",
        "status",
    )


def stream_ingest_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Count total, failed, schema-drifted and late files per entity and landing hour.

    The running counts, four rows an hour, are small enough for Spark's built-in state store.
    """
    lake = open_stream_lakehouse(spark, data_dir, output_dir, "ingest_health")
    file_stream = stream_event_files(
        spark, lake.stored_path("event_files"), pace.max_files_per_batch
    )
    files = repartition_if_small(
        file_stream, "arrival_id", sized_like=lake.read("event_files")
    )
    is_valid = isnull("reason")
    is_late = col("landed_at") > col("emitted_at") + minutes_interval(
        LATE_AFTER_MINUTES
    )
    hourly_counts = (
        parse_and_validate_files(files)
        .groupBy("entity", time_bucket_start("landed_at", 60).alias("hour_start"))
        .agg(
            count("*").alias("files"),
            count_if(col("reason") == "unreadable").alias("unreadable"),
            count_if(col("reason") != "unreadable").alias("rejected"),
            count_if(is_valid & (size(undeclared_field_names()) > 0)).alias(
                "with_rescued"
            ),
            count_if(is_valid & (size(missing_field_names()) > 0)).alias(
                "with_missing"
            ),
            count_if(is_valid & is_late).alias("late"),
        )
    )

    def upsert_hourly_counts(batch_lake: Lakehouse, updated_counts: DataFrame) -> None:
        batch_lake.upsert("ingest_health", updated_counts, ["entity", "hour_start"])

    return run_aggregate_stream(
        lake, hourly_counts, upsert_hourly_counts, pace, HEALTH_STATE_PARTITIONS
    ).read("ingest_health")
