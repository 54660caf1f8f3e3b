"""Tests for the history jobs: event files, topic messages, backfills and sampling."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pytest

from moraine.model import ENTITIES, ITEMS, ORDERS, SCHEMAS
from moraine.plans.history import (
    history_backfill_to_gold,
    history_order_sample,
    history_to_event_files,
    history_to_topic_messages,
    load_export,
)
from moraine.session import overridden
from moraine.sources.lakehouse import Lakehouse
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    query,
    write_tables,
)

ORDER_SUMMARY_SQL = """
    SELECT order_id, customer_id, order_status,
        (SELECT count(*) FROM {{ history_events }} WHERE order_id = firsts.order_id)
    FROM {{ first_history_orders }} AS firsts
"""


def assert_events_match_history(entity, bodies, data_dir):
    events = [json.loads(body, parse_float=Decimal) for body in bodies]
    assert all(
        list(event) == entity.field_names and event["schema_version"] == 1
        for event in events
    )
    now = datetime.now(timezone.utc)
    assert all(
        timedelta(0)
        <= now - datetime.fromisoformat(event["emitted_at"])
        < timedelta(minutes=20)
        for event in events
    )
    payload_cols = ", ".join(entity.payload_names)
    expected_sql = f"SELECT record_key, {payload_cols} FROM {{{{ history_events }}}} WHERE entity = '{entity.name}'"
    assert_same_rows(
        [list(event.values())[:-2] for event in events],
        query(data_dir, expected_sql)[1],
    )


def test_event_files_contain_exactly_the_declared_fields(spark, odd_dir, output_dir):
    history_to_event_files(spark, odd_dir, output_dir)
    lake = Lakehouse(spark, None, output_dir)
    for entity in ENTITIES:
        (folder,) = lake.folders(f"history_events_{entity.name}")
        lines = [
            line
            for path in Path(folder).glob("part-*.json")
            for line in path.read_bytes().splitlines()
        ]
        assert_events_match_history(entity, lines, odd_dir)
    assert_same_rows(
        lake.read("history_skipped_orders"), [(6, "o2", "late"), (7, "o3", None)]
    )


def test_messages_contain_exactly_the_declared_fields(spark, odd_dir):
    messages = history_to_topic_messages(spark, odd_dir).collect()
    for entity in ENTITIES:
        assert_events_match_history(
            entity,
            [row.value for row in messages if row.topic == f"shop_{entity.name}"],
            odd_dir,
        )


def test_csv_exports_produce_the_same_events(spark, odd_dir, tmp_path):
    def format_csv_field(value):
        return "" if value is None else '"{}"'.format(str(value).replace('"', '""'))

    for entity in ENTITIES:
        header = [
            column.split()[0] for column in SCHEMAS[entity.history_table].split(", ")
        ]
        # Reverse the column order, add an extra column, and omit line numbers from the orders and items exports.
        start_col = int(entity in (ORDERS, ITEMS))
        lines = [
            ",".join(map(format_csv_field, ["extra", *row[start_col:][::-1]]))
            for row in [header, *EDGE_CASE_TABLES[entity.history_table]]
        ]
        (tmp_path / f"{entity.history_table}.csv").write_text("\n".join(lines))
    events_df = history_to_event_files(spark, str(tmp_path), csv_dir=str(tmp_path))
    assert_matches_definition(events_df, "history_to_event_files", odd_dir)


def test_backfill_is_idempotent(spark, odd_dir, output_dir):
    gold_df = history_backfill_to_gold(spark, odd_dir, output_dir)
    snapshot = Lakehouse(spark, None, output_dir)
    assert snapshot.read("schema_registry").count() == 4
    assert Counter(row.reason for row in snapshot.read("dead_letters").collect()) == {
        "too_long": 2,
        "null_key": 2,
    }

    assert_same_rows(history_backfill_to_gold(spark, odd_dir, output_dir), gold_df)
    for table in ("bronze_items", "dead_letters"):
        assert_same_rows(snapshot.reopened().read(table), snapshot.read(table))


@pytest.fixture
def later_export(tmp_path) -> str:
    """Write a second export whose new records reuse line numbers from the first."""
    return write_tables(
        tmp_path / "later",
        history_orders=[
            (
                EDGE_CASE_TABLES["history_orders"][0][0],
                "new order",
                "new customer",
                "created",
            )
        ],
        history_customers=[(1, "new customer", "ZZ", "vila")],
    )


def test_backfill_from_later_export_adds_new_keys(
    spark, odd_dir, later_export, output_dir
):
    old_rows = (
        history_backfill_to_gold(spark, odd_dir, output_dir)
        .select("customer_state", "total_orders")
        .collect()
    )
    updated_df = history_backfill_to_gold(spark, later_export, output_dir)
    assert_same_rows(
        updated_df.select("customer_state", "total_orders"), [*old_rows, ("ZZ", 1)]
    )


def test_load_export_is_idempotent_and_matches_backfill(
    spark, odd_dir, later_export, tmp_path, output_dir
):
    lake = Lakehouse(spark, None, output_dir)
    export_dir = str(tmp_path / "export")
    history_to_event_files(spark, odd_dir, export_dir)
    assert_matches_definition(
        load_export(lake, export_dir), "history_backfill_to_gold", odd_dir
    )
    file_count = lake.read("file_ledger").count()
    load_export(lake, export_dir)
    history_to_event_files(spark, later_export, export_dir)
    assert load_export(lake, export_dir).filter("customer_state = 'ZZ'").count() == 1
    assert (
        lake.read("file_ledger").count() == file_count + 2
        and lake.read("drift_history").isEmpty()
    )


def test_sample_returns_all_orders_when_history_is_small(spark, odd_dir):
    assert_same_rows(
        history_order_sample(spark, odd_dir).drop("draw_no"),
        query(odd_dir, ORDER_SUMMARY_SQL)[1],
    )


def test_sample_depends_on_seed_not_partitioning(spark, larger_sample_dir):
    sample = history_order_sample(spark, larger_sample_dir).collect()
    assert sorted(row.draw_no for row in sample) == list(range(1, 26))
    assert {(row[0], *row[2:]) for row in sample} <= set(
        query(larger_sample_dir, ORDER_SUMMARY_SQL)[1]
    )
    with overridden(
        spark,
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_same_rows(history_order_sample(spark, larger_sample_dir), sample)

    reseeded_sample = history_order_sample(
        spark, larger_sample_dir, size=30, seed=1
    ).collect()
    assert len(reseeded_sample) == 30
    assert (
        len(
            {row.order_id for row in reseeded_sample} & {row.order_id for row in sample}
        )
        < 6
    )
