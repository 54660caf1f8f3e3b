"""Tests that streaming results are unaffected by micro-batch boundaries, restarts and replayed batches."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from moraine.jobs import find_jobs
from moraine.plans.ingest import ingest_event_backlog
from moraine.session import overridden
from moraine.sources.lakehouse import Lakehouse
from moraine.streaming.alerts import stream_drift_alerts, stream_new_field_alerts
from moraine.streaming.bursts import stream_burst_episodes, stream_burst_windows
from moraine.streaming.ingest import ingest_event_stream
from moraine.streaming.layers import stream_events_to_gold, stream_gold_state_features
from moraine.streaming.runner import Pace
from tests.odd_rows import customer, item, order
from tests.support import (
    IncrementalLakehouse,
    assert_matches_definition,
    assert_same_rows,
    at_minute,
    make_event_files,
    start_checks_concurrently,
    write_tables,
)

STREAMING_JOBS = {
    name: job
    for name, job in find_jobs().items()
    if job.__module__.startswith("moraine.streaming")
}
ONE_FILE_PER_BATCH = Pace(max_files_per_batch=1)


@pytest.fixture(scope="module")
def replays(request, spark, odd_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("replays")

    def check_replay(name: str) -> None:
        # Streams can safely share an output directory, except that the two that write Bronze need separate ones.
        source = IncrementalLakehouse(odd_dir, base_dir / name)
        output_dir = str(
            base_dir / ("layers" if name == "stream_events_to_gold" else "output")
        )
        source.land(26)
        STREAMING_JOBS[name](spark, source.data_dir, output_dir)
        source.land(19)
        source.land()
        assert_matches_definition(
            STREAMING_JOBS[name](
                spark, source.data_dir, output_dir, ONE_FILE_PER_BATCH
            ),
            name,
            odd_dir,
        )

    yield from start_checks_concurrently(request, check_replay)


def test_unsorted_source_with_one_file_per_batch_matches_definition(
    spark, sample_dir, tmp_path, output_dir
):
    source = IncrementalLakehouse(sample_dir, tmp_path / "data", is_sorted=False)
    for count in (300, None):
        source.land(count)
    outcomes_df = ingest_event_stream(
        spark, source.data_dir, output_dir, ONE_FILE_PER_BATCH
    )
    assert_matches_definition(outcomes_df, "ingest_event_stream", sample_dir)
    assert len(Lakehouse(spark, None, output_dir).folders("file_ledger")) == 2


def test_arrival_below_high_water_mark_fails_stream(
    spark, odd_dir, tmp_path, output_dir
):
    source = IncrementalLakehouse(odd_dir, tmp_path / "data", is_sorted=False)
    source.land(5)
    stream_new_field_alerts(spark, source.data_dir, output_dir)
    source.land()
    with pytest.raises(StreamingQueryException, match="ArrivalOrderError"):
        stream_new_field_alerts(spark, source.data_dir, output_dir)


def test_interrupted_backlog_resumes_from_high_water_mark(
    spark, odd_dir, tmp_path, output_dir, monkeypatch
):
    source = IncrementalLakehouse(odd_dir, tmp_path / "data", is_sorted=False)
    original_commit = Lakehouse.commit
    for count in (20, None):
        source.land(count)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(Lakehouse, "commit", lambda lake: original_commit(lake) or 1 / 0)
        stream_drift_alerts(spark, source.data_dir, output_dir, ONE_FILE_PER_BATCH)
    assert_matches_definition(
        stream_drift_alerts(spark, source.data_dir, output_dir),
        "stream_drift_alerts",
        odd_dir,
    )


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_batch_writes_only_affected_windows(
    spark, tmp_path, output_dir, broadcast_threshold
):
    items = (
        item(f"i{minute}", burst_flag=True, emitted_at=at_minute(minute).isoformat())
        for minute in (-1, 60, 3000, 1)
    )
    files = make_event_files(*(("items", body) for body in items))
    source = IncrementalLakehouse(
        write_tables(tmp_path / "all", event_files=files), tmp_path / "data"
    )
    with overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        for count in (3, 1):
            source.land(count)
            stream_burst_windows(spark, source.data_dir, output_dir)
    change_dirs = Lakehouse(spark, None, f"{output_dir}/streams/burst_windows").folders(
        "burst_windows", with_changes=True
    )
    assert_same_rows(
        spark.read.parquet(change_dirs[-1]).select("window_start", "item_count"),
        [(at_minute(-5), 2), (at_minute(0), 1)],
    )


def test_gold_stream_includes_rows_loaded_by_another_job(
    spark, odd_dir, tmp_path, output_dir
):
    source = IncrementalLakehouse(odd_dir, tmp_path / "data")
    for job, count in (
        (stream_events_to_gold, 10),
        (ingest_event_backlog, 30),
        (stream_events_to_gold, None),
    ):
        source.land(count)
        result_df = job(spark, source.data_dir, output_dir)
    assert_matches_definition(result_df, "stream_events_to_gold", odd_dir)


def test_small_batches_against_large_tables(
    spark, larger_sample_dir, tmp_path, output_dir
):
    source = IncrementalLakehouse(larger_sample_dir, tmp_path / "data")
    # The second batch is below this broadcast threshold and Bronze is above it, so rows are filtered before the joins.
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        for count in (5000, 150):
            source.land(count)
            state_features_df = stream_events_to_gold(
                spark, source.data_dir, output_dir
            )
    assert_matches_definition(
        state_features_df, "stream_events_to_gold", source.data_dir
    )

    lake = Lakehouse(spark, None, output_dir)
    assert_matches_definition(
        lake.read("silver_cleaned_orders"), "stream_silver_orders", source.data_dir
    )
    assert_matches_definition(
        lake.read("gold_loyalty_tier_metrics"),
        "stream_gold_loyalty_tiers",
        source.data_dir,
    )


@pytest.mark.parametrize("is_committed", [False, True])
def test_batch_replayed_after_crash_is_applied_exactly_once(
    spark, odd_dir, output_dir, monkeypatch, is_committed
):
    original_commit = Lakehouse.commit

    def simulate_crash(lake):
        if is_committed:
            original_commit(lake)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Lakehouse, "commit", simulate_crash)
        stream_drift_alerts(spark, odd_dir, output_dir)
    assert_matches_definition(
        stream_drift_alerts(spark, odd_dir, output_dir), "stream_drift_alerts", odd_dir
    )


def test_stream_with_trigger_interval_runs_until_stopped(
    spark, odd_dir, tmp_path, output_dir
):
    session = spark.newSession()
    source = IncrementalLakehouse(odd_dir, tmp_path / "data")
    source.land(20)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_new_field_alerts,
            session,
            source.data_dir,
            output_dir,
            Pace("100 milliseconds"),
        )
        while not session.streams.active and not future.done():
            time.sleep(0.1)
        for stream in session.streams.active:
            stream.processAllAvailable()
            source.land()
            stream.processAllAvailable()
            stream.stop()
    assert_matches_definition(future.result(), "stream_new_field_alerts", odd_dir)


def test_late_arriving_customer_reassigns_order_from_null_state(
    spark, tmp_path, output_dir
):
    files = make_event_files(
        ("orders", order("early", "c1", emitted_at=at_minute(1).isoformat())),
        ("orders", order("late", "c2", emitted_at=at_minute(2).isoformat())),
        ("customers", customer("c2")),
        ("customers", customer("c1")),
    )
    source = IncrementalLakehouse(
        write_tables(tmp_path / "all", event_files=files), tmp_path / "data"
    )
    assert stream_gold_state_features(spark, source.data_dir, output_dir).isEmpty()

    for count, expected in (
        (2, [(None, 2, at_minute(2))]),
        (1, [(None, 1, at_minute(1)), ("AA", 1, at_minute(2))]),
        (1, [("AA", 2, at_minute(2))]),
    ):
        source.land(count)
        state_features_df = stream_gold_state_features(
            spark, source.data_dir, output_dir
        )
        assert_same_rows(
            state_features_df.select(
                "customer_state", "total_orders", "latest_activity_at"
            ),
            expected,
        )


def test_late_arriving_item_merges_two_burst_episodes(spark, tmp_path, output_dir):
    minutes = [1, 11, 16.001, 6, 0]
    files = make_event_files(
        *(
            (
                "items",
                item(
                    f"i{minute}",
                    burst_flag=True,
                    emitted_at=at_minute(minute).isoformat(),
                ),
            )
            for minute in minutes
        )
    )
    files_without_producer = [(*file[:3], None, file[4]) for file in files]
    source = IncrementalLakehouse(
        write_tables(tmp_path / "all", event_files=files_without_producer),
        tmp_path / "data",
    )

    for count, expected in (
        (3, [(1, 1, 1), (11, 11, 1), (16.001, 16.001, 1)]),
        (2, [(0, 11, 4), (16.001, 16.001, 1)]),
    ):
        source.land(count)
        episodes_df = stream_burst_episodes(spark, source.data_dir, output_dir)
        assert_same_rows(
            episodes_df.select("episode_start", "episode_end", "item_count"),
            [
                (at_minute(start), at_minute(end), item_count)
                for start, end, item_count in expected
            ],
        )
