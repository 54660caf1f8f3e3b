"""Approximate monitoring metrics computed with sketches, whose size does not grow with the row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from moraine.functions.json_values import json_type
from moraine.functions.times import calendar_date, millis_between
from moraine.functions.values import value_identity
from moraine.operators.bronze import rescued_values, union_bronze_tables
from moraine.operators.gold import STATE_SOURCES
from moraine.operators.joins import lookup_join
from moraine.operators.silver import enrich_orders
from moraine.operators.sketches import estimate_frequent_values
from moraine.operators.validation import get_valid_events
from moraine.sources.folders import checkpoint, scratch_folder, stage
from moraine.sources.lakehouse import Lakehouse

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
LOG2_REGISTERS = 14

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Allowing for sketch error, this includes every ID with at least 0.1% of the references and none below 0.05%.
MIN_REPORTED_SHARE = 0.00075


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct keys in valid events per entity, daily and overall, to monitor redeliveries."""
    # Hash the keys because the HLL sketch ignores empty strings.
    daily_sketches = (
        get_valid_events(Lakehouse(spark, data_dir).read("event_files"))
        .groupBy("entity", calendar_date("landed_at").alias("landing_date"))
        .agg(
            count("*").alias("events"),
            hll_sketch_agg(xxhash64("record_key"), LOG2_REGISTERS).alias("keys"),
        )
    )
    return daily_sketches.groupingSets(
        [["entity", "landing_date"], ["entity"]], "entity", "landing_date"
    ).agg(
        F.sum("events").alias("event_count"),
        hll_sketch_estimate(hll_union_agg("keys")).alias("distinct_keys"),
    )


def approx_rescued_cardinality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct scalar values per rescued field, to distinguish flags from IDs before promoting a field."""
    rescued = rescued_values(
        union_bronze_tables(Lakehouse(spark, data_dir, output_dir).bronze())
    )
    sketch = hll_sketch_agg(expr(value_identity("value")), LOG2_REGISTERS)
    return (
        rescued.filter(f"{json_type('value')} IN ('string', 'number', 'boolean')")
        .groupBy("entity", "field")
        .agg(
            count("*").alias("value_count"),
            hll_sketch_estimate(sketch).alias("distinct_values"),
        )
    )


def approx_hot_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in a single pass: order and customer IDs with at least 0.1% of the references in valid events."""
    events = get_valid_events(Lakehouse(spark, data_dir).read("event_files"))
    references = events.unpivot([], ["order_id", "customer_id"], "field", "id_value")
    hot_keys = estimate_frequent_values(
        references, ["field"], "id_value", MIN_REPORTED_SHARE
    )
    return hot_keys.toDF("field", "id_value", "mentions", "mention_total")


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the median and upper quantiles of order value per state, which are robust to outliers."""
    orders = enrich_orders(Lakehouse(spark, data_dir, output_dir).bronze(STATE_SOURCES))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    with scratch_folder(spark) as scratch:
        values = stage(
            orders.selectExpr(
                "struct(customer_state) AS state", "order_id", "total_value"
            ),
            scratch,
        )
        estimates = stage(
            values.groupBy("state").agg(
                *_approx_percentiles("total_value", **quantiles)
            ),
            scratch,
        )
        # The sketch stores doubles, which can lose cent precision, so use the order value nearest to each estimate.
        nearest_aggs = (
            expr(f"min_by(total_value, abs(total_value - {name})) AS {name}")
            for name in quantiles
        )
        return checkpoint(
            lookup_join(values, estimates, ["state"], "inner", salt_by="order_id")
            .groupBy("state.customer_state")
            .agg(
                count("*").alias("total_orders"),
                *nearest_aggs,
                F.max("total_value").alias("max_value"),
            )
        )


def approx_ingest_lag_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate quantiles of the lag between event emission and ingestion, per entity and day."""
    return (
        union_bronze_tables(Lakehouse(spark, data_dir, output_dir).bronze())
        .filter("emitted_at IS NOT NULL")
        .withColumn("lag", millis_between("emitted_at", "_ingested_at"))
        .groupBy("entity", calendar_date("_ingested_at").alias("ingest_date"))
        .agg(
            count("*").alias("row_count"),
            *_approx_percentiles("lag", p50_ms=0.5, p95_ms=0.95, p99_ms=0.99),
            F.max("lag").alias("max_ms"),
        )
    )


def _approx_percentiles(column: str, **quantiles: float) -> list[Column]:
    """Return one aliased column per quantile. All index the same aggregate, so Spark builds a single sketch."""
    estimates = percentile_approx(column, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
