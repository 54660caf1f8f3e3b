"""Tests for the side effects of the layer jobs: catalog entries, persisted tables and output files."""

from __future__ import annotations

import json
import re
from decimal import Decimal
from pathlib import Path

import pytest

from moraine.model import ENTITIES
from moraine.plans.bronze import bronze_compaction, rescued_column_promotion
from moraine.plans.impact import impact_map_nodes, build_lineage_nodes
from moraine.plans.ingest import ingest_event_backlog
from moraine.plans.layers import (
    create_lakehouse_layers,
    events_to_gold_refresh,
    lakehouse_setup_load_report,
    layer_reconciliation,
)
from moraine.plans.silver import (
    SILVER_TABLE,
    silver_cleaned_orders,
    silver_incremental_upsert,
)
from moraine.sources.lakehouse import Lakehouse
from moraine.sources.metadata import read_script_folder, read_spark_catalog
from tests.support import (
    IncrementalLakehouse,
    assert_matches_definition,
    assert_same_rows,
)


def test_layers_are_queryable_by_name_and_reflect_bronze_inserts(
    spark, odd_dir, output_dir
):
    first_run_rows = create_lakehouse_layers(spark, odd_dir, output_dir).collect()
    assert_same_rows(
        create_lakehouse_layers(spark, odd_dir, output_dir), first_run_rows
    )
    for table_name in (
        "silver.cleaned_orders",
        "gold.state_revenue_features",
        "gold.loyalty_tier_metrics",
    ):
        assert_matches_definition(
            spark.table(table_name), table_name.replace(".", "_"), odd_dir
        )

    late_item = ["o3_1", "o3", '{"item_price": 7}']
    spark.sql(
        "INSERT INTO bronze.items (order_item_id, order_id, _rescued_data) VALUES (?, ?, ?)",
        late_item,
    )
    assert spark.sql(
        "SELECT total_revenue FROM gold.loyalty_tier_metrics WHERE tier = ''"
    ).first()[0] == Decimal(7)


def test_setup_load_report_registers_tables_and_is_idempotent(
    spark, odd_dir, tmp_path, output_dir
):
    first_run_df = lakehouse_setup_load_report(
        spark, odd_dir, output_dir, prefix="one_"
    )
    assert_matches_definition(
        spark.table("one_gold.state_revenue_features"),
        "events_to_gold_refresh",
        odd_dir,
    )
    bronze_compaction(spark, odd_dir, output_dir)

    rerun_df = lakehouse_setup_load_report(spark, odd_dir, output_dir, prefix="one_")
    assert_same_rows(
        rerun_df,
        first_run_df.select(
            *(name.replace("before", "after") for name in first_run_df.columns)
        ),
    )
    report_df = Lakehouse(spark, None, output_dir).read("impact_report")
    assert_matches_definition(report_df, "events_to_impact_report", odd_dir)
    with pytest.raises(ValueError, match="another prefix"):
        create_lakehouse_layers(spark, odd_dir, str(tmp_path / "other"), prefix="one_")


def test_builds_lineage_from_spark_catalog_and_sql_scripts(
    spark, odd_dir, tmp_path, output_dir
):
    create_lakehouse_layers(spark, odd_dir, output_dir, prefix="mapped_")
    (tmp_path / "sql").mkdir()
    (tmp_path / "sql" / "views.sql").write_text(
        "CREATE VIEW silver.cleaned_orders AS SELECT * FROM bronze.orders JOIN bronze.items USING (order_id);\n"
        "CREATE VIEW gold.loyalty_tier_metrics AS SELECT * FROM silver.cleaned_orders;"
    )
    catalog = read_spark_catalog(spark, "mapped_")
    scripts = read_script_folder(spark, str(tmp_path / "sql"))
    nodes = (
        build_lineage_nodes(
            catalog, scripts, Lakehouse(spark, odd_dir).read("schema_registry")
        )
        .filter("level > 0")
        .collect()
    )
    assert (len(nodes), sum(node.column_count for node in nodes)) == (7, 57)
    assert {node.node: node.status for node in nodes if node.status != "OK"} == {
        "bronze.items": "DRIFT",
        "silver.cleaned_orders": "AFFECTED",
        "gold.loyalty_tier_metrics": "AFFECTED",
    }


def test_impact_map_is_written_as_json(spark, odd_dir, output_dir):
    def read_json_records(table_name):
        (folder,) = Lakehouse(spark, None, output_dir).folders(table_name)
        return [
            json.loads(line)
            for path in Path(folder).glob("part-*.json")
            for line in path.read_bytes().splitlines()
        ]

    impact_map_nodes(spark, odd_dir, output_dir)
    (visits_node,) = (
        node
        for node in read_json_records("impact_map_nodes")
        if node["node"] == "bronze.visits"
    )
    assert visits_node["columns"][:2] == [
        {"name": "record_id", "type": "varchar"},
        {"name": "preço (R$)", "type": "timestamp"},
    ]
    assert read_json_records("impact_map_summary") == [
        {
            "total_tables": 5,
            "total_columns": 9,
            "last_change": "2025-03-28T23:59:59.994000",
        }
    ]


def test_gold_refresh_is_idempotent(spark, odd_dir, output_dir):
    events_to_gold_refresh(spark, odd_dir, output_dir)
    first_snapshot = Lakehouse(spark, odd_dir, output_dir)
    assert_matches_definition(
        first_snapshot.read("gold_loyalty_tier_metrics"),
        "stream_gold_loyalty_tiers",
        odd_dir,
    )

    events_to_gold_refresh(spark, odd_dir, output_dir)
    for table_name in (
        "bronze_items",
        "dead_letters",
        SILVER_TABLE,
        "gold_state_revenue_features",
    ):
        assert_same_rows(
            first_snapshot.reopened().read(table_name), first_snapshot.read(table_name)
        )


def test_silver_upsert_matches_full_refresh_and_is_idempotent(
    spark, odd_dir, output_dir
):
    existing_df = silver_cleaned_orders(spark, odd_dir, output_dir).select(
        "order_id", "_ingested_at"
    )
    silver_incremental_upsert(spark, odd_dir, output_dir)
    upserted_df = Lakehouse(spark, odd_dir, output_dir).read(SILVER_TABLE)
    assert_matches_definition(upserted_df, "stream_silver_orders", odd_dir)
    assert existing_df.exceptAll(upserted_df.select(*existing_df.columns)).isEmpty()

    assert silver_incremental_upsert(spark, odd_dir, output_dir).isEmpty()
    assert_same_rows(
        Lakehouse(spark, odd_dir, output_dir).read(SILVER_TABLE), upserted_df
    )


def test_silver_upsert_includes_intermediate_bronze_loads(
    spark, odd_dir, tmp_path, output_dir
):
    source = IncrementalLakehouse(odd_dir, tmp_path / "data")
    source.land(25)
    events_to_gold_refresh(spark, source.data_dir, output_dir)
    source.land(15)
    ingest_event_backlog(spark, source.data_dir, output_dir)
    source.land()
    silver_incremental_upsert(spark, source.data_dir, output_dir)
    assert_matches_definition(
        Lakehouse(spark, None, output_dir).read(SILVER_TABLE),
        "stream_silver_orders",
        odd_dir,
    )


def test_reconciliation_detects_stale_silver_table(spark, odd_dir, output_dir):
    Lakehouse(spark, odd_dir, output_dir).publish(
        SILVER_TABLE, silver_cleaned_orders(spark, odd_dir).filter("order_id != 'o3'")
    )
    unbalanced_df = layer_reconciliation(spark, odd_dir, output_dir).filter(
        "NOT is_balanced"
    )
    assert_same_rows(unbalanced_df.select("measure"), [("orders",)])


def test_compaction_preserves_rows_and_partitions_by_date(
    spark, odd_dir, output_dir, capsys
):
    original_tables = Lakehouse(spark, odd_dir).bronze()
    assert {
        row.file_count
        for row in bronze_compaction(spark, odd_dir, output_dir).collect()
    } == {1}
    lake = Lakehouse(spark, odd_dir, output_dir)
    for entity in ENTITIES:
        assert lake.read(entity.bronze_table).dtypes == original_tables[entity].dtypes
        assert_same_rows(lake.read(entity.bronze_table), original_tables[entity])
    for snapshot in (Lakehouse(spark, odd_dir), lake):
        single_day_df = snapshot.read("bronze_orders", days=["2025-03-22"]).select(
            "order_id"
        )
        assert_same_rows(single_day_df, [("o3",), ("o4",)])
    single_day_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*ingest_date#\d+ = 2025-03-22", capsys.readouterr().out
    )


def test_rescued_column_promotion_is_lossless(spark, odd_dir, output_dir):
    rescued_column_promotion(spark, odd_dir, output_dir)
    lake = Lakehouse(spark, odd_dir, output_dir)
    promoted_df = lake.read("bronze_orders_promoted")
    assert set(promoted_df.columns) == {
        *lake.read("bronze_orders").columns,
        "loyalty_tier",
        "original_timestamp",
    }
    assert dict(
        promoted_df.filter("_rescued_data != '{}'")
        .select("order_id", "_rescued_data")
        .collect()
    ) == {
        "o2": '{"a":[1]}',
        "o3": '{"original_timestamp":"2025-02-30T10:00:00"}',
        "o5": '["loyalty_tier"]',
        "o6": '{"loyalty_tier": "unassigned"} trailing',
    }
