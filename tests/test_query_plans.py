"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from moraine.functions.json_values import parse_records
from moraine.model import CUSTOMERS, ITEMS, ORDERS, PAYMENTS
from moraine.operators.gold import TIER_SOURCES, tier_metrics
from moraine.operators.silver import around, cleaned_orders, enrich_orders
from moraine.operators.validation import get_valid_events
from moraine.operators.versions import link_event_schemas
from moraine.session import overridden
from moraine.sources.folders import stage
from moraine.sources.lakehouse import Lakehouse

# The JVM does not JIT-compile methods above this bytecode size, so they run many times slower.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def lake(spark, sample_dir):
    with overridden(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield Lakehouse(spark, sample_dir)


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_bodies_are_parsed_once_in_jvm_with_predicate_pushdown(lake, explain):
    plan = explain(
        get_valid_events(lake.read("event_files"), [CUSTOMERS]).filter(
            "customer_state = 'AA'"
        )
    )
    assert plan.count("from_json(") == parse_records("body").count("from_json(")
    assert "StringStartsWith(file_name,customers_)" in plan
    assert "Python" not in plan


def test_validation_codegen_stays_below_jit_limit(lake, explain):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        explain(get_valid_events(lake.read("event_files")), "codegen"),
    )
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_schema_windows_are_partitioned_by_block(lake, explain):
    window_specs = re.findall(
        r"windowspecdefinition\((.*?)arrival_id",
        explain(link_event_schemas(lake.read("event_files"))),
    )
    assert window_specs and all(
        "block#" in partitioning for partitioning in window_specs
    )


def test_silver_shuffles_orders_twice_and_other_tables_once(lake, explain):
    assert (
        len(
            re.findall(r"(?m)^\(\d+\) Exchange", explain(cleaned_orders(lake.bronze())))
        )
        == 5
    )


def test_gold_prunes_unused_columns(lake, explain):
    plan = explain(tier_metrics(enrich_orders(lake.bronze(TIER_SOURCES))))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "order_id:string,_rescued_data:string",
        "order_id:string,price:decimal(18,2),_rescued_data:string",
    ]


def test_small_batch_lookup_uses_pruned_scans_without_shuffle(
    spark, larger_sample_dir, capsys
):
    bronze = Lakehouse(spark, larger_sample_dir).bronze()
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        related_tables = around(stage(bronze[ORDERS].dropna().limit(3)), bronze)
        for entity in (CUSTOMERS, ITEMS, PAYMENTS):
            related_tables[entity].explain("formatted")
            plan = capsys.readouterr().out
            assert (
                f"GreaterThanOrEqual({entity.link}," in plan
                and "hashpartitioning" not in plan
            )
