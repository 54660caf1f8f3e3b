"""Run streams so that each micro-batch is applied to the tables exactly once, in arrival order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    lit,
    percentile_approx,
    sequence,
)

from moraine.model import SCHEMAS
from moraine.operators.joins import exclude_existing_keys
from moraine.operators.ordering import first_per_key
from moraine.plans.loading import check_high_water_mark, find_unloaded_files
from moraine.session import overridden
from moraine.sources.folders import scratch_folder, stage
from moraine.sources.lakehouse import Lakehouse
from moraine.sources.landing import stream_event_files, watch_folder

ApplyBatch = Callable[[Lakehouse, DataFrame], object]


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a stream. By default it processes all available data as one batch and then stops.

    With an ``interval`` such as ``"1 minute"`` it runs until it is stopped. ``max_files_per_batch`` splits the
    backlog into batches with approximately as many rows as that number of Parquet or JSON files contains.
    """

    interval: str | None = None
    max_files_per_batch: int | None = None


def open_stream_lakehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> Lakehouse:
    """Open the lakehouse with a per-stream output directory, ``streams/<name>``, so streams can run concurrently."""
    return Lakehouse(spark, data_dir, output_dir and f"{output_dir}/streams/{name}")


def run_file_stream(
    lake: Lakehouse,
    apply_batch: ApplyBatch,
    trigger_config: Pace,
    checkpoint_dir: str | None = None,
    landing_dir: str | None = None,
) -> Lakehouse:
    """Pass ``event_files``, or the unloaded files in ``landing_dir``, to ``apply_batch`` by ascending ``arrival_id``.

    Each trigger splits the whole backlog into id ranges, regardless of file layout. Each range is committed
    atomically with its last id as the high-water mark, so a restart skips completed ranges. A later trigger
    containing an id at or below the mark fails with ``ArrivalOrderError`` and changes nothing.
    """

    def on_trigger(batch_df: DataFrame, progress_key: str, batch_id: int) -> None:
        batch_lake = lake.reopened()
        last_batch_id, high_water_mark = batch_lake.note(progress_key) or (None, None)
        files = (
            find_unloaded_files(batch_lake, landing_dir).selectExpr(
                "*", "file_name AS origin"
            )
            if landing_dir
            else batch_df
        )
        first_id, end_ids = _compute_batch_bounds(files, trigger_config)
        if batch_id != last_batch_id:
            check_high_water_mark(first_id, high_water_mark, "the stream")
        with scratch_folder(lake.spark) as scratch:
            # Sort a multi-batch backlog once, so each batch's range filter benefits from data skipping.
            files = (
                stage(files.drop("origin").orderBy("arrival_id"), scratch)
                if end_ids[1:]
                else files.drop("origin")
            )
            for end_id in [
                end_id
                for end_id in end_ids
                if high_water_mark is None or end_id > high_water_mark
            ]:
                start_id = first_id if high_water_mark is None else high_water_mark + 1
                apply_batch(
                    batch_lake,
                    files.filter(col("arrival_id").between(start_id, end_id)),
                )
                batch_lake.set_note(progress_key, [batch_id, end_id])
                batch_lake.commit()
                batch_lake, high_water_mark = lake.reopened(), end_id

    if landing_dir:
        stream = watch_folder(lake.spark, landing_dir)
    else:
        event_files = stream_event_files(lake.spark, lake.stored_path("event_files"))
        stream = event_files.selectExpr("*", "_metadata.file_path AS origin")
    progress_key = _run_stream(
        lake, stream, on_trigger, trigger_config, checkpoint_dir, {}
    )
    return _ensure_tables_initialized(
        lake.reopened(), progress_key, apply_batch, SCHEMAS["event_files"]
    )


def run_aggregate_stream(
    lake: Lakehouse,
    stream: DataFrame,
    apply_batch: ApplyBatch,
    trigger_config: Pace,
    state_partitions: int,
) -> Lakehouse:
    """Pass the updated rows of an order-independent streaming aggregation to ``apply_batch``.

    Each batch's writes are committed atomically with its batch id, which makes replays after a restart idempotent:
    the batch either committed nothing or is recognised as already applied.
    """

    def on_trigger(batch_df: DataFrame, progress_key: str, batch_id: int) -> None:
        batch_lake = lake.reopened()
        if batch_lake.note(progress_key) == [batch_id, None]:
            # A replayed batch must still be evaluated for the state stores to advance.
            batch_df.write.format("noop").mode("append").save()
            return
        apply_batch(batch_lake, batch_df)
        batch_lake.set_note(progress_key, [batch_id, None])
        batch_lake.commit()

    # A stream copies the session config at startup, and opens one state store per shuffle partition.
    progress_key = _run_stream(
        lake,
        stream,
        on_trigger,
        trigger_config,
        None,
        {"spark.sql.shuffle.partitions": str(state_partitions)},
    )
    return _ensure_tables_initialized(
        lake.reopened(), progress_key, apply_batch, stream.schema.toDDL()
    )


def append_unseen(
    lake: Lakehouse,
    table_name: str,
    df: DataFrame,
    keys: Sequence[str],
    dated_by: str | None = None,
) -> DataFrame:
    """Append the earliest-arriving row for each key not already in the table, and return the appended rows."""
    deduplicated = first_per_key(df, keys)
    if not lake.has(table_name):
        return lake.append(table_name, deduplicated, dated_by)
    with scratch_folder(lake.spark) as scratch:
        # Staging gives Spark the batch's actual size, so it can broadcast the keys and avoid shuffling the table.
        return lake.append(
            table_name,
            exclude_existing_keys(
                stage(deduplicated, scratch), lake.read(table_name), keys
            ),
            dated_by,
        )


def get_covered_dates(df: DataFrame, start: Column, end: Column) -> list[str]:
    """Return the dates covered by any row's time range, for pruning reads of a date-partitioned table."""
    dates = df.select(
        explode(sequence(start.cast("date"), end.cast("date"))).alias("day")
    ).distinct()
    return [day for (day,) in dates.select(col("day").cast("string")).collect()]


def _run_stream(
    lake: Lakehouse,
    stream: DataFrame,
    on_trigger: Callable[[DataFrame, str, int], None],
    trigger_config: Pace,
    checkpoint_dir: str | None,
    settings: dict[str, str],
) -> str:
    """Run a stream until it terminates, and return the metadata key that stores its progress."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        on_trigger(
            batch_df,
            f"stream {lake.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}",
            batch_id,
        )

    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger_options)
    )
    with overridden(lake.spark, settings):
        query = writer.start(
            checkpointLocation=checkpoint_dir or f"{lake.output_dir}/_checkpoint"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return f"stream {query.id}"


def _ensure_tables_initialized(
    lake: Lakehouse, progress_key: str, apply_batch: ApplyBatch, schema: str
) -> Lakehouse:
    """Create the tables by applying an empty batch if the stream has not processed any data yet."""
    if lake.note(progress_key) is None:
        apply_batch(lake, lake.spark.createDataFrame([], schema))
        lake.set_note(progress_key, [-1, None])
        lake.commit()
    return lake


def _compute_batch_bounds(
    files: DataFrame, trigger_config: Pace
) -> tuple[int | None, list[int]]:
    """Return the minimum ``arrival_id`` and each batch's last id. The ``origin`` column is a row's source file."""
    file_count_expr = (
        count_distinct("origin") if trigger_config.max_files_per_batch else lit(1)
    )
    first_id, last_id, file_count = files.agg(
        F.min("arrival_id"), F.max("arrival_id"), file_count_expr
    ).first()
    if first_id is None:
        return None, []
    batch_count = ceil(file_count / (trigger_config.max_files_per_batch or 1))
    quantiles = [i / batch_count for i in range(1, batch_count)]
    boundaries = (
        files.agg(percentile_approx("arrival_id", quantiles)).first()[0]
        if quantiles
        else []
    )
    return first_id, sorted(
        {*(min(boundary, last_id) for boundary in boundaries), last_id}
    )
