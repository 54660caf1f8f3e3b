"""Gold tables and business reports on how schema drift and late-arriving data affect their metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    row_number,
    when,
)

from moraine.functions.money import sum_money
from moraine.functions.times import calendar_date
from moraine.model import CUSTOMERS, ITEMS, ORDERS
from moraine.operators.gold import (
    STATE_SOURCES,
    TIER,
    TIER_SOURCES,
    state_features,
    tier_metrics,
)
from moraine.operators.joins import lookup_join, narrow, union_all
from moraine.operators.silver import enrich_orders, repair_items, join_customer_address
from moraine.sources.lakehouse import BronzeTables, Lakehouse

STATE_TABLE = "gold_state_revenue_features"
TIER_TABLE = "gold_loyalty_tier_metrics"


def gold_state_revenue_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish orders, revenue, bot bursts and the latest activity per customer state, built from Bronze via Silver."""
    lake = Lakehouse(spark, data_dir, output_dir)
    return lake.publish(
        STATE_TABLE, state_features(enrich_orders(lake.bronze(STATE_SOURCES)))
    )


def gold_loyalty_tier_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish orders and revenue per loyalty tier, a field that exists only in rescued data."""
    lake = Lakehouse(spark, data_dir, output_dir)
    return lake.publish(
        TIER_TABLE, tier_metrics(enrich_orders(lake.bronze(TIER_SOURCES)))
    )


def state_tier_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate orders, revenue and bursts by state and tier, with subtotals for each and a grand total."""
    orders = enrich_orders(Lakehouse(spark, data_dir, output_dir).bronze(STATE_SOURCES))
    pre_aggregated = orders.groupBy("customer_state", expr(TIER)).agg(
        count("*").alias("orders"),
        F.sum("total_value").alias("revenue"),
        count_if("is_burst_event").alias("bursts"),
    )
    # Cube the pre-aggregated rows to avoid expanding every order. The zero row ensures a grand total on empty input.
    zero_row = spark.range(1).selectExpr("0L AS orders", "0L AS bursts")
    totals = (
        union_all([pre_aggregated, zero_row])
        .cube("customer_state", "tier")
        .agg(
            expr(
                "array('state_tier', 'state', 'tier', 'all')[CAST(grouping_id() AS int)]"
            ).alias("level"),
            F.sum("orders").alias("order_count"),
            sum_money("revenue").alias("total_revenue"),
            F.sum("bursts").alias("burst_orders"),
        )
    )
    return totals.filter("order_count > 0 OR level = 'all'").selectExpr(
        "level", "* EXCEPT (level)"
    )


def gold_state_as_of(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days_back: int = 7,
) -> DataFrame:
    """Compare current per-state metrics with those as of ``days_back`` days before the last order was ingested.

    Both snapshots come from one pass over Bronze, using ingestion timestamps to reconstruct the earlier one.
    """
    bronze = Lakehouse(spark, data_dir, output_dir).bronze(STATE_SOURCES)
    cutoff = (
        bronze[ORDERS]
        .selectExpr(f"max(_ingested_at) - make_dt_interval({days_back})")
        .scalar()
    )
    snapshots = _build_order_snapshots(bronze, col("_ingested_at") <= cutoff)
    agg_exprs = []
    for suffix, in_snapshot in (("then", ~col("is_now")), ("now", col("is_now"))):
        agg_exprs += [
            count_if(in_snapshot).alias(f"orders_{suffix}"),
            sum_money("value", in_snapshot).alias(f"revenue_{suffix}"),
            count_if(in_snapshot & col("is_burst")).alias(f"bursts_{suffix}"),
        ]
    totals = snapshots.groupBy("customer_state").agg(*agg_exprs)
    return totals.select("customer_state", cutoff.alias("cutoff"), *totals.columns[1:])


def _build_order_snapshots(bronze: BronzeTables, was_loaded: Column) -> DataFrame:
    """Return each order's customer state, value and burst flag now (``is_now``) and, if it existed, at the cutoff."""
    order_totals = (
        repair_items(bronze[ITEMS])
        .withColumn("was_loaded", was_loaded)
        .groupBy("order_id")
        .agg(
            expr("sum(IF(was_loaded, healed_price, NULL))").alias("value_then"),
            expr("bool_or(was_loaded AND is_burst)").alias("burst_then"),
            F.sum("healed_price").alias("value_now"),
            bool_or("is_burst").alias("burst_now"),
        )
    )
    orders = bronze[ORDERS].select(
        "order_id", "customer_id", was_loaded.alias("was_loaded")
    )
    states = bronze[CUSTOMERS].select(
        "customer_id",
        when(was_loaded, col("customer_state")).alias("state_then"),
        col("customer_state").alias("state_now"),
    )
    return (
        lookup_join(orders, states, ["customer_id"], "left", salt_by="order_id")
        .join(order_totals, "order_id", "left")
        .selectExpr(
            "was_loaded",
            "stack(2, false, state_then, value_then, burst_then, true, state_now, value_now, burst_now)"
            " AS (is_now, customer_state, value, is_burst)",
        )
        .filter("is_now OR was_loaded")
    )


def late_revenue_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Show how daily order counts and revenue change when late orders are restated to their original event time."""
    orders = enrich_orders(
        Lakehouse(spark, data_dir, output_dir).bronze([ORDERS, ITEMS])
    )
    dated = orders.withColumns(
        {
            "booked_day": calendar_date("emitted_at"),
            "true_day": calendar_date("event_timestamp"),
        }
    )
    unpivoted = dated.selectExpr(
        "total_value",
        "NOT booked_day <=> true_day AS is_moved",
        "stack(2, true, booked_day, false, true_day) AS (is_booked, day)",
    )
    is_booked = col("is_booked")
    is_moved = col("is_moved")
    return unpivoted.groupBy("day").agg(
        count_if(is_booked).alias("booked_orders"),
        sum_money("total_value", is_booked).alias("booked_revenue"),
        count_if(~is_booked).alias("true_orders"),
        sum_money("total_value", ~is_booked).alias("true_revenue"),
        count_if(is_moved & ~is_booked).alias("moved_in"),
        count_if(is_moved & is_booked).alias("moved_out"),
    )


def healed_revenue_by_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report revenue recovered by healing and items missing price or freight due to schema drift, per state."""
    bronze = Lakehouse(spark, data_dir, output_dir).bronze(STATE_SOURCES)
    items = repair_items(bronze[ITEMS]).selectExpr(
        "*", "IF(price IS NULL, healed_price, NULL) AS recovered_price"
    )
    order_totals = items.groupBy("order_id").agg(
        count("*").alias("items"),
        F.sum("price").alias("plain"),
        count("recovered_price").alias("rescued"),
        F.sum("recovered_price").alias("recovered"),
        count_if(isnull("healed_price")).alias("unpriced"),
        count_if(isnull("freight_value")).alias("freightless"),
    )
    return (
        join_customer_address(bronze[ORDERS], bronze[CUSTOMERS])
        .join(order_totals, "order_id")
        .groupBy("customer_state")
        .agg(
            F.sum("items").alias("item_count"),
            sum_money("plain").alias("plain_revenue"),
            F.sum("rescued").alias("rescued_items"),
            sum_money("recovered").alias("recovered_revenue"),
            F.sum("unpriced").alias("unpriced_items"),
            F.sum("freightless").alias("items_without_freight"),
            expr("count_if(rescued + unpriced + freightless > 0)").alias(
                "drifted_orders"
            ),
        )
    )


def top_burst_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, top_n: int = 100
) -> DataFrame:
    """Rank the ``top_n`` customers by bot-burst order count, with the item count and value of those orders."""
    lake = Lakehouse(spark, data_dir, output_dir)
    customer_totals = (
        enrich_orders(lake.bronze([ORDERS, ITEMS]))
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_orders"),
            count_if("is_burst_event").alias("burst_orders"),
            expr("sum(IF(is_burst_event, item_count, 0))").alias("burst_items"),
            sum_money("total_value", col("is_burst_event")).alias("burst_value"),
        )
    )
    sort_keys = [desc("burst_orders"), desc("burst_value"), "customer_id"]
    top_customers = (
        customer_totals.filter("burst_orders > 0").orderBy(*sort_keys).limit(top_n)
    )
    states = narrow(
        lake.read(CUSTOMERS.bronze_table).select("customer_id", "customer_state"),
        top_customers,
        ["customer_id"],
    )
    return (
        top_customers.withColumn("place", row_number().over(Window.orderBy(*sort_keys)))
        .join(states, "customer_id", "left")
        .select("customer_id", "place", "customer_state", *customer_totals.columns[1:])
    )
