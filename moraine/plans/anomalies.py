"""Anomaly detection for attacks that have no burst flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    hour,
    hypot,
    log,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from moraine.functions.money import sum_money
from moraine.functions.times import calendar_date, time_bucket_start
from moraine.model import MONEY_TOTAL
from moraine.operators.gold import STATE_SOURCES
from moraine.operators.joins import lookup_join
from moraine.operators.silver import enrich_orders
from moraine.sources.folders import stage
from moraine.sources.lakehouse import Lakehouse


def state_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 4.0,
) -> DataFrame:
    """Score every hour in which a state had orders against the baseline for that state and time of day.

    Both scores are in standard deviations. ``volume_score`` is the Poisson deviance residual of the order count
    against the state's daily average, weighted by the overall hourly distribution. ``value_score`` compares the
    hour's order values with the state's, on a log scale so that one outlier does not dominate the baseline. A bot
    attack raises the first and lowers the second; ``anomaly_score`` is their Euclidean norm. The burst flag does not
    affect the scores: ``flagged_orders`` only shows which anomalies were already flagged. Orders without any
    timestamp are excluded.
    """
    orders = enrich_orders(Lakehouse(spark, data_dir, output_dir).bronze(STATE_SOURCES))
    expected_order_value = exp(col("log_mean") + col("log_variance") / 2)
    return (
        _with_baseline(stage(_aggregate_by_state_hour(orders)))
        .select(
            "customer_state",
            "hour_start",
            "order_count",
            F.round("expected", 4).alias("expected_orders"),
            "revenue",
            (col("expected") * expected_order_value)
            .try_cast(MONEY_TOTAL)
            .alias("expected_revenue"),
            "flagged_orders",
            F.round(_volume_score(), 4).alias("volume_score"),
            F.round(_value_score(), 4).alias("value_score"),
        )
        .withColumn("anomaly_score", F.round(hypot("volume_score", "value_score"), 4))
        .withColumn("is_anomaly", col("anomaly_score") >= threshold)
    )


def _aggregate_by_state_hour(orders: DataFrame) -> DataFrame:
    log_value = when(col("total_value") > 0, log("total_value"))
    return (
        orders.withColumn("placed_at", coalesce("emitted_at", "event_timestamp"))
        .filter("placed_at IS NOT NULL")
        .groupBy(
            "customer_state", time_bucket_start("placed_at", 60).alias("hour_start")
        )
        .agg(
            count("*").alias("order_count"),
            sum_money("total_value").alias("revenue"),
            count_if("is_burst_event").alias("flagged_orders"),
            count(log_value).alias("valued"),
            F.sum(log_value).alias("log_sum"),
            F.sum(log_value * log_value).alias("log_squares"),
        )
        .withColumn("time_of_day", hour("hour_start"))
    )


def _with_baseline(hourly_stats: DataFrame) -> DataFrame:
    """Add the ``expected`` order count, and the ``log_mean`` and ``log_variance`` of the state's order values."""
    # Wrap the state in a struct to make the join key null-safe.
    hourly_stats = hourly_stats.withColumn("state", struct("customer_state"))
    log_mean = try_divide(F.sum("log_sum"), F.sum("valued"))
    state_stats = hourly_stats.groupBy("state").agg(
        F.sum("order_count").alias("state_orders"),
        log_mean.alias("log_mean"),
        (try_divide(F.sum("log_squares"), F.sum("valued")) - log_mean * log_mean).alias(
            "log_variance"
        ),
    )
    # Safe to broadcast: at most 24 rows, regardless of order volume.
    hourly_profile = broadcast(
        hourly_stats.groupBy("time_of_day").agg(
            F.sum("order_count").alias("orders_at_time")
        )
    )
    share_of_day = (
        col("orders_at_time") / hourly_stats.agg(F.sum("order_count")).scalar()
    )
    day_count = hourly_stats.agg(count_distinct(calendar_date("hour_start"))).scalar()
    return (
        lookup_join(hourly_stats, state_stats, ["state"], "inner", salt_by="hour_start")
        .join(hourly_profile, "time_of_day")
        .withColumn("expected", col("state_orders") / day_count * share_of_day)
    )


def _volume_score() -> Column:
    observed = col("order_count")
    expected = col("expected")
    deviance = 2 * (observed * log(observed / expected) - (observed - expected))
    return signum(observed - expected) * sqrt(F.abs(deviance))


def _value_score() -> Column:
    variance_of_sum = col("valued") * col("log_variance")
    residual = col("log_sum") - col("valued") * col("log_mean")
    return when(variance_of_sum > 1e-9, residual / sqrt(variance_of_sum)).otherwise(0.0)
