"""Gold-layer business metrics over Silver orders, defined as SQL expressions so catalog views can reuse them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from moraine.model import CUSTOMERS, ITEMS, MONEY, MONEY_TOTAL, ORDERS

# The Bronze tables that each Gold table depends on.
STATE_SOURCES = (ORDERS, CUSTOMERS, ITEMS)
TIER_SOURCES = (ORDERS, ITEMS)

TIER = "coalesce(loyalty_tier, 'unassigned') AS tier"

_REVENUE = f"CAST(sum(total_value) AS {MONEY_TOTAL}) AS total_revenue"
_TIER_AGGREGATES = ("count(*) AS order_count", _REVENUE)
_STATE_AGGREGATES = (
    "count(*) AS total_orders",
    _REVENUE,
    "count_if(is_burst_event) AS suspicious_burst_count",
    "max(event_timestamp) AS latest_activity_at",
)
STATE_COLUMNS = (
    "customer_state",
    "total_orders",
    "total_revenue",
    f"CAST(total_revenue / total_orders AS {MONEY}) AS avg_order_value",
    "suspicious_burst_count",
    "latest_activity_at",
)


def state_features(silver_orders: DataFrame) -> DataFrame:
    """Aggregate orders, revenue, bot bursts and latest activity by customer state. Nulls form their own group."""
    return (
        silver_orders.groupBy("customer_state")
        .agg(*map(expr, _STATE_AGGREGATES))
        .selectExpr(*STATE_COLUMNS)
    )


def tier_metrics(silver_orders: DataFrame) -> DataFrame:
    """Aggregate order count and revenue by loyalty tier."""
    return silver_orders.groupBy(expr(TIER)).agg(*map(expr, _TIER_AGGREGATES))


def state_features_sql(silver_table: str) -> str:
    """Return the SQL equivalent of :func:`state_features` for a catalog table."""
    aggregate_query = f"SELECT customer_state, {', '.join(_STATE_AGGREGATES)} FROM {silver_table} GROUP BY ALL"
    return f"SELECT {', '.join(STATE_COLUMNS)} FROM ({aggregate_query})"


def tier_metrics_sql(silver_table: str) -> str:
    """Return the SQL equivalent of :func:`tier_metrics` for a catalog table."""
    return (
        f"SELECT {TIER}, {', '.join(_TIER_AGGREGATES)} FROM {silver_table} GROUP BY ALL"
    )
