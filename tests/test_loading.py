"""Tests that loads are lossless, resumable and idempotent. The malformed event bodies are synthetic."""

from __future__ import annotations

import json
import os

import pytest

from moraine.model import ENTITIES
from moraine.plans.drift import event_schema_versions, registry_upsert
from moraine.plans.events import (
    event_rescued_values,
    event_routing,
    count_topic_deliveries,
)
from moraine.plans.ingest import (
    bronze_orders_merge,
    event_dead_letters,
    ingest_event_backlog,
)
from moraine.plans.loading import ArrivalOrderError
from moraine.sources.lakehouse import Lakehouse
from moraine.sources.landing import list_folder, with_bodies
from moraine.streaming.ingest import ingest_event_stream
from tests.odd_rows import order
from tests.support import (
    IncrementalLakehouse,
    assert_matches_definition,
    assert_same_rows,
    make_event_files,
    query,
    write_tables,
)

EXTRA_FIELDS = {
    "trace.id": 1161079623309639151260,
    "país": "東\n",
    "n": "12",
    "device": {"z": [1.5, "a", None], "a": {}},
    "no": None,
}


def test_schema_version_increments_on_field_revert_but_not_type_change(spark, tmp_path):
    bodies = [{"a": 1}, {"a": "x"}, {"a": 1, "b": None}, {"a": 1}]
    data_dir = write_tables(
        tmp_path,
        event_files=make_event_files(
            *(("orders", body) for body in bodies), ("items", {})
        ),
    )
    versions_df = (
        event_schema_versions(spark, data_dir)
        .orderBy("arrival_id")
        .select("version", "status")
    )
    assert versions_df.collect() == [
        (1, "OK"),
        (1, "OK"),
        (2, "DRIFT"),
        (3, "DRIFT"),
        (1, "OK"),
    ]


def test_undeclared_fields_are_rescued_with_their_types(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path,
        event_files=make_event_files(
            ("orders", order("a", **EXTRA_FIELDS)), ("orders", order("b"))
        ),
    )
    merged_rows = bronze_orders_merge(spark, data_dir, output_dir).collect()
    assert {row.order_id: json.loads(row._rescued_data) for row in merged_rows} == {
        "a": EXTRA_FIELDS,
        "b": {},
    }
    assert {
        row.field: json.loads(row.json_value)
        for row in event_rescued_values(spark, data_dir).collect()
    } == EXTRA_FIELDS

    rerun_df = bronze_orders_merge(spark, data_dir, output_dir)
    assert_same_rows(rerun_df, [(*row[:-1], False) for row in merged_rows])


def test_interrupted_incremental_loads_match_single_load(
    spark, odd_dir, tmp_path, output_dir, monkeypatch
):
    source = IncrementalLakehouse(odd_dir, tmp_path / "data")
    source.land(25)
    ingest_event_backlog(spark, source.data_dir, output_dir)

    source.land(5)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Lakehouse, "replace", lambda *_: 1 / 0)
        ingest_event_backlog(spark, source.data_dir, output_dir)

    source.land()
    outcomes_df = ingest_event_stream(spark, source.data_dir, output_dir)
    assert_matches_definition(outcomes_df, "ingest_event_stream", odd_dir)

    lake = Lakehouse(spark, source.data_dir, output_dir)
    tables = {
        f"{entity.bronze_table}_merge": entity.bronze_table for entity in ENTITIES
    }
    tables |= {
        "drift_log": "drift_history",
        "event_dead_letters": "dead_letters",
        "registry_upsert": "schema_registry",
    }
    for definition, table_name in tables.items():
        df = lake.read(table_name).drop(
            "_rescued_data",
            "_ingested_at",
            "landed_at",
            "producer",
            "body",
            "is_changed",
        )
        assert_same_rows(
            df,
            query(
                odd_dir, f"SELECT {', '.join(df.columns)} FROM {{{{ {definition} }}}}"
            )[1],
        )


def test_incremental_registry_upserts_match_single_run(
    spark, odd_dir, tmp_path, output_dir
):
    source = IncrementalLakehouse(odd_dir, tmp_path / "data")
    for count in (27, None):
        source.land(count)
        registry_df = registry_upsert(spark, source.data_dir, output_dir)
    assert_same_rows(
        registry_df.drop("is_changed"),
        registry_upsert(spark, odd_dir).drop("is_changed"),
    )


def test_lagging_ingestion_catches_up_without_changing_registry(
    spark, odd_dir, tmp_path, output_dir
):
    registry_df = registry_upsert(spark, odd_dir, output_dir).drop("is_changed")
    source = IncrementalLakehouse(odd_dir, tmp_path / "data")
    for count in (27, None):
        source.land(count)
        outcomes_df = ingest_event_stream(spark, source.data_dir, output_dir)
        assert_same_rows(
            Lakehouse(spark, None, output_dir)
            .read("schema_registry")
            .drop("is_changed"),
            registry_df,
        )
    assert_matches_definition(outcomes_df, "ingest_event_stream", odd_dir)


def test_out_of_order_file_is_rejected(spark, tmp_path, output_dir):
    files = make_event_files(
        ("orders", order("a", "first")), ("orders", order("a", "second"))
    )
    bronze_orders_merge(
        spark, write_tables(tmp_path / "early", event_files=files[1:]), output_dir
    )
    with pytest.raises(ArrivalOrderError, match="arrival 10 came after"):
        bronze_orders_merge(
            spark, write_tables(tmp_path / "late", event_files=files), output_dir
        )


@pytest.mark.parametrize("ingest", [ingest_event_backlog, ingest_event_stream])
def test_json_files_are_ingested_exactly_once_in_arrival_order(
    spark, tmp_path, output_dir, ingest
):
    landing_dir = tmp_path / "landing zone"

    def write_landing_file(name: str, body: str, mtime: int) -> None:
        (landing_dir / name).parent.mkdir(exist_ok=True)
        (landing_dir / name).write_text(body)
        os.utime(landing_dir / name, (mtime, mtime))

    write_landing_file(
        "orders_z é+1.json", json.dumps(order("a", "first"), indent=2), 1000
    )
    write_landing_file("orders_a.json", json.dumps(order("a", "second")), 2000)
    write_landing_file("orders_b.txt", json.dumps(order("b")), 2000)
    write_landing_file("day=1/orders_c.json", json.dumps(order("c")), 2000)
    ingest(spark, str(tmp_path), output_dir, landing_dir=str(landing_dir))
    write_landing_file("orders_d.json", '{"order_id": "d"}', 3000)
    write_landing_file("orders_e é+%.json", "", 4000)
    ingest(spark, str(tmp_path), output_dir, landing_dir=str(landing_dir))

    lake = Lakehouse(spark, None, output_dir)
    assert_same_rows(
        lake.read("bronze_orders").select("order_id", "customer_id"),
        [("a", "first"), ("d", None)],
    )
    assert_same_rows(
        lake.read("file_ledger").select(
            "arrival_id", "file_name", "outcome", "version"
        ),
        [
            (1, "orders_z é+1.json", "loaded", 1),
            (2, "orders_a.json", "duplicate", 1),
            (3, "orders_b.txt", "ignored", None),
            (4, "orders_d.json", "loaded", 2),
            (5, "orders_e é+%.json", "unreadable", None),
        ],
    )
    assert_same_rows(
        lake.read("dead_letters").select("arrival_id", "reason", "body"),
        [(5, "unreadable", "")],
    )


def test_filtered_out_files_are_not_read(spark, tmp_path):
    # The .gz file is deliberately not compressed, so any attempt to read it fails.
    for name, mtime in (("orders_old.json.gz", 1000), ("orders_new.json", 2000)):
        (tmp_path / name).write_text("{}")
        os.utime(tmp_path / name, (mtime, mtime))
    new_files_df = list_folder(spark, str(tmp_path)).filter(
        "file_name = 'orders_new.json'"
    )
    assert with_bodies(new_files_df, str(tmp_path)).select("body").collect() == [
        ("{}",)
    ]


def test_quarantine_preserves_raw_bodies(spark, odd_dir, output_dir):
    event_dead_letters(spark, odd_dir, output_dir)
    expected = query(
        odd_dir,
        "SELECT arrival_id, body FROM event_files SEMI JOIN {{ event_dead_letters }} USING (arrival_id)",
    )
    assert_same_rows(
        Lakehouse(spark, None, output_dir)
        .read("quarantine")
        .select("arrival_id", "body"),
        expected[1],
    )


def test_dropped_files_are_counted(spark, odd_dir, output_dir):
    event_routing(spark, odd_dir, output_dir)
    counts_df = Lakehouse(spark, None, output_dir).read("dropped_files")
    assert_same_rows(
        counts_df, [("ignored", 1), ("unknown_entity", 3), ("unreadable", 6)]
    )


def test_binary_messages_are_routed_by_topic(spark):
    messages = [
        ("shop_items", b"{}"),
        ("shop_items", b"{"),
        ("shop_items", None),
        ("shop_items_old", b"{}"),
        ("items", b"{}"),
    ]
    assert_same_rows(
        count_topic_deliveries(
            spark.createDataFrame(messages, "topic string, value binary")
        ),
        [
            ("shop_items", "items", 3, 1, 2, 0),
            ("shop_items_old", None, 1, 0, 0, 1),
            ("items", None, 1, 0, 0, 1),
        ],
    )
