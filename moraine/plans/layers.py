"""Jobs that span Bronze, Silver and Gold."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, count, forall, lit

from moraine.functions.money import sum_money
from moraine.model import ENTITIES, ITEMS, LAYERS, MONEY_TOTAL, ORDERS
from moraine.operators import gold, silver
from moraine.operators.joins import union_all
from moraine.plans.gold import STATE_TABLE, TIER_TABLE
from moraine.plans.impact import events_to_impact_report
from moraine.plans.ingest import ingest_event_backlog
from moraine.plans.loading import load_files
from moraine.plans.silver import SILVER_TABLE, rebuild_silver
from moraine.session import run_concurrently
from moraine.sources.folders import Location, checkpoint, stage
from moraine.sources.lakehouse import BronzeTables, Lakehouse

# Maps each of the seven tables to its revenue column, if it has one.
_REVENUE_COLUMNS = {
    "bronze.orders": None,
    "bronze.customers": None,
    "bronze.items": "healed_price",
    "bronze.payments": None,
    "silver.cleaned_orders": "total_value",
    "gold.state_revenue_features": "total_revenue",
    "gold.loyalty_tier_metrics": "total_revenue",
}

# The totals compared during reconciliation, and the measures available for each.
_MEASURES = ("orders", "items", "revenue", "freight")
_TOTALS = {
    "bronze_total": _MEASURES,
    "orphaned": _MEASURES,
    "silver_total": _MEASURES,
    "gold_state_total": ("orders", "revenue"),
    "gold_tier_total": ("orders", "revenue"),
}


def events_to_gold_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load pending files into Bronze, publish Silver and both Gold tables, and return the per-state Gold table."""
    lake = Lakehouse(spark, data_dir, output_dir)
    return load_and_publish(lake, lake.read("event_files"))


def load_and_publish(lake: Lakehouse, files_df: DataFrame) -> DataFrame:
    """Load files and rebuild Silver and Gold. The load commits first, so retrying a failed rebuild does not reload."""
    load_files(lake, files_df)
    lake.commit()
    orders_df = rebuild_silver(lake)
    state_features_df, _ = run_concurrently(
        lake.spark,
        [
            lambda: lake.replace(STATE_TABLE, gold.state_features(orders_df)),
            lambda: lake.replace(TIER_TABLE, gold.tier_metrics(orders_df)),
        ],
    )
    lake.commit()
    return state_features_df


def create_lakehouse_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Register all seven tables in the Spark SQL catalog and return their column and row counts.

    The Bronze tables point to the data that loads into ``output_dir`` write, and Silver and Gold are views over
    them, so every load is visible immediately. The schemas are named ``<prefix>bronze`` and so on. A trial run
    (no ``output_dir``) defaults to a unique prefix.
    """
    prefix = _resolve_schema_prefix(prefix, output_dir)
    _set_up_layers(Lakehouse(spark, data_dir, output_dir), prefix)

    def describe_table(qualified_name: str) -> DataFrame:
        layer, table_name = qualified_name.split(".")
        df = spark.table(prefix + qualified_name)
        return df.selectExpr(
            f"'{layer}' AS layer",
            f"'{table_name}' AS table_name",
            f"{len(df.columns)} AS column_count",
            "count(*) AS row_count",
        )

    return union_all(map(describe_table, _REVENUE_COLUMNS))


def lakehouse_setup_load_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Set up a lakehouse, load pending files, and report table changes and the downstream impact of schema drift.

    Each step is also a standalone job: :func:`create_lakehouse_layers`, ``ingest_event_backlog`` and
    ``events_to_impact_report``. Row counts and revenue for the seven tables are queried through the catalog
    before and after the load.
    """
    lake = Lakehouse(spark, data_dir, output_dir)
    prefix = _resolve_schema_prefix(prefix, output_dir)
    _set_up_layers(lake, prefix)
    before_df = _snapshot_table_metrics(spark, prefix, "before")
    ingest_event_backlog(spark, data_dir, lake.output_dir)
    after_df, impact_df = run_concurrently(
        spark,
        [
            partial(_snapshot_table_metrics, spark, prefix, "after"),
            partial(events_to_impact_report, spark, data_dir, lake.output_dir),
        ],
    )
    versions_df = (
        lake.reopened()
        .read("schema_registry")
        .selectExpr("'bronze.' || entity AS table_name", "version_no")
    )
    return (
        impact_df.join(before_df.join(after_df, "table_name"), "table_name", "full")
        .join(versions_df, "table_name", "left")
        .selectExpr(
            *("table_name", "coalesce(status_after, 'OK') AS status", "version_no"),
            *("rows_before", "rows_after", "revenue_before", "revenue_after"),
        )
    )


def _resolve_schema_prefix(prefix: str | None, output_dir: str | None) -> str:
    if prefix is None:
        return "" if output_dir else f"trial_{uuid.uuid4().hex[:12]}_"
    if not f"{prefix}bronze".isidentifier():
        raise ValueError(f"{prefix!r} cannot begin the name of a schema")
    return prefix


def _set_up_layers(lake: Lakehouse, prefix: str) -> None:
    spark = lake.spark
    for layer in LAYERS:
        schema_uri = Location(spark, f"{lake.output_dir}/catalog/{prefix}{layer}").uri()
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {prefix}{layer} LOCATION {{folder}}",
            folder=schema_uri,
        )
    catalog_names = {
        entity.bronze_table: f"{prefix}bronze.{entity.name}" for entity in ENTITIES
    }
    run_concurrently(
        spark,
        [partial(lake.expose, table, name) for table, name in catalog_names.items()],
    )
    lake.commit()

    view_queries = {
        "silver.cleaned_orders": silver.cleaned_orders_sql(f"{prefix}bronze"),
        "gold.state_revenue_features": gold.state_features_sql(
            f"{prefix}silver.cleaned_orders"
        ),
        "gold.loyalty_tier_metrics": gold.tier_metrics_sql(
            f"{prefix}silver.cleaned_orders"
        ),
    }
    for name, query in view_queries.items():
        spark.sql(f"CREATE OR REPLACE VIEW {prefix}{name} AS {query}")


def _snapshot_table_metrics(spark: SparkSession, prefix: str, when: str) -> DataFrame:
    """Snapshot the current row count and revenue of each of the seven tables."""

    def compute_metrics(name: str, revenue_col: str | None) -> DataFrame:
        df = spark.table(prefix + name)
        total_revenue = (
            sum_money(revenue_col) if revenue_col else lit(None).cast(MONEY_TOTAL)
        )
        return (silver.repair_items(df) if name == "bronze.items" else df).select(
            lit(name).alias("table_name"),
            count("*").alias(f"rows_{when}"),
            total_revenue.alias(f"revenue_{when}"),
        )

    return checkpoint(
        union_all(
            compute_metrics(name, revenue_col)
            for name, revenue_col in _REVENUE_COLUMNS.items()
        )
    )


def layer_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile order, item, revenue and freight totals across Bronze, Silver and Gold, excluding orphaned items.

    Each layer is aggregated independently. Published tables are checked as is, so a stale table is reported as
    unbalanced; a layer that was never published is built for the check.
    """
    lake = Lakehouse(spark, data_dir, output_dir)
    bronze = lake.bronze(gold.STATE_SOURCES)
    if lake.has(SILVER_TABLE):
        orders_df = lake.read(SILVER_TABLE)
    else:
        enriched_df = silver.enrich_orders(bronze)
        orders_df = stage(
            enriched_df.selectExpr(
                *(col for col in silver.SILVER_COLUMNS if col in enriched_df.columns)
            )
        )
    state_features_df = (
        lake.read(STATE_TABLE)
        if lake.has(STATE_TABLE)
        else gold.state_features(orders_df)
    )
    tier_metrics_df = (
        lake.read(TIER_TABLE) if lake.has(TIER_TABLE) else gold.tier_metrics(orders_df)
    )
    amount_dfs = [
        _bronze_amounts(bronze),
        _select_measure_amounts(
            orders_df,
            "silver_total",
            orders="1L",
            items="item_count",
            revenue="total_value",
            freight="freight_value",
        ),
        _select_measure_amounts(
            state_features_df,
            "gold_state_total",
            orders="total_orders",
            revenue="total_revenue",
        ),
        _select_measure_amounts(
            tier_metrics_df,
            "gold_tier_total",
            orders="order_count",
            revenue="total_revenue",
        ),
        _zero_amounts(spark),
    ]
    totals_df = (
        union_all(amount_dfs)
        .groupBy("total")
        .agg(
            *(F.sum(measure).cast(MONEY_TOTAL).alias(measure) for measure in _MEASURES)
        )
        .unpivot("total", _MEASURES, "measure", "amount")
        .groupBy("measure")
        .pivot("total", list(_TOTALS))
        .max("amount")
    )
    downstream_totals = array_compact(
        array("silver_total", "gold_state_total", "gold_tier_total")
    )
    expected_total = F.col("bronze_total") - F.col("orphaned")
    return totals_df.withColumn(
        "is_balanced", forall(downstream_totals, lambda total: total == expected_total)
    )


def _select_measure_amounts(
    df: DataFrame, total_name: str, **measures: str
) -> DataFrame:
    """Select each row's contribution to the named total, with one column per measure."""
    return df.selectExpr(
        f"'{total_name}' AS total",
        *(f"{expr} AS {name}" for name, expr in measures.items()),
    )


def _zero_amounts(spark: SparkSession) -> DataFrame:
    """Return placeholder rows so that totals with no input rows default to 0."""
    return union_all(
        _select_measure_amounts(
            spark.sql("SELECT 1"), total, **dict.fromkeys(measures, "0L")
        )
        for total, measures in _TOTALS.items()
    )


def _bronze_amounts(bronze: BronzeTables) -> DataFrame:
    """Return the Bronze amounts. Items with no matching order count toward both ``bronze_total`` and ``orphaned``."""
    item_amounts_df = (
        silver.aggregate_item_totals(bronze[ITEMS])
        .join(
            bronze[ORDERS].selectExpr("order_id", "true AS has_order"),
            "order_id",
            "left",
        )
        .selectExpr(
            "explode(IF(has_order, array('bronze_total'), array('bronze_total', 'orphaned'))) AS total",
            "item_count AS items",
            "total_value AS revenue",
            "freight_value AS freight",
        )
    )
    return union_all(
        [
            item_amounts_df,
            _select_measure_amounts(bronze[ORDERS], "bronze_total", orders="1L"),
        ]
    )
