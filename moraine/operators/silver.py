"""Silver: one denormalised row per order, with drifted fields recovered from the rescued data.

The rules are SQL strings so that the catalog's Silver view (see :func:`cleaned_orders_sql`) can share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from moraine.functions.json_values import parse_rescued_data, plain_text
from moraine.functions.values import as_flag, as_number, as_wall_time
from moraine.model import CUSTOMERS, ITEMS, MONEY, MONEY_TOTAL, ORDERS, PAYMENTS
from moraine.operators.joins import lookup_join, narrow, prefilter, union_all
from moraine.sources.lakehouse import BronzeTables

# The rescued fields that the rules below read.
RECOVERED_FIELDS = {
    ITEMS.name: ("item_price", "burst_flag"),
    ORDERS.name: ("original_timestamp", "loyalty_tier"),
}

SILVER_COLUMNS = (
    "order_id",
    "customer_state",
    "customer_city",
    "order_status",
    "item_count",
    "total_value",
    "freight_value",
    "payment_type",
    "payment_installments",
    "event_timestamp",
    "loyalty_tier",
    "is_burst_event",
    "schema_version",
    "_ingested_at",
)

_VIEW_SALTS = 4096

_RESCUED = f"{parse_rescued_data()} AS rescued"
_ITEM_REPAIRS = (
    f"coalesce(price, {as_number('rescued.item_price', MONEY)}) AS healed_price",
    f"{as_flag('rescued.burst_flag')} AS is_burst",
)
_ORDER_REPAIRS = (
    f"{as_wall_time('rescued.original_timestamp')} AS original_timestamp",
    f"{plain_text('rescued.loyalty_tier')} AS loyalty_tier",
)
_EVENT_TIME = "coalesce(original_timestamp, emitted_at) AS event_timestamp"
_ITEM_AGGREGATES = (
    "count(*) AS items",
    "sum(healed_price) AS prices",
    "sum(freight_value) AS freight",
    "bool_or(is_burst) AS any_burst",
)
_ITEM_TOTALS = (
    "coalesce(items, 0) AS item_count",
    f"CAST(coalesce(prices, 0) AS {MONEY_TOTAL}) AS total_value",
    f"CAST(coalesce(freight, 0) AS {MONEY_TOTAL}) AS freight_value",
    "coalesce(any_burst, false) AS is_burst_event",
)
_PAYMENT_AGGREGATES = (
    "max(payment_type) AS payment_type",
    "max(payment_installments) AS payment_installments",
)


def repair_items(items: DataFrame) -> DataFrame:
    """Add ``healed_price`` (``price``, falling back to the rescued ``item_price``) and ``is_burst`` to Bronze items."""
    return heal_item_events(items.selectExpr("*", _RESCUED))


def heal_item_events(events: DataFrame) -> DataFrame:
    """Apply the :func:`repair_items` rules to validated events, whose ``rescued`` fields are already parsed."""
    return events.selectExpr("* EXCEPT (rescued)", *_ITEM_REPAIRS)


def heal_orders(orders: DataFrame) -> DataFrame:
    """Add ``original_timestamp``, ``loyalty_tier`` and ``event_timestamp`` (when the order was actually placed)."""
    repaired = orders.selectExpr("*", _RESCUED).selectExpr(
        "* EXCEPT (rescued)", *_ORDER_REPAIRS
    )
    return repaired.selectExpr("*", _EVENT_TIME)


def join_customer_address(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_state`` and ``customer_city``.

    The join key can be skewed: a single guest account may hold a third of the orders.
    """
    addresses = customers.select("customer_id", "customer_state", "customer_city")
    return lookup_join(orders, addresses, ["customer_id"], "left", salt_by="order_id")


def aggregate_item_totals(items: DataFrame) -> DataFrame:
    """Compute ``item_count``, ``total_value``, ``freight_value`` and ``is_burst_event`` per ``order_id``."""
    return _sum_items_by_order(items).selectExpr("order_id", *_ITEM_TOTALS)


def payment_summary(payments: DataFrame) -> DataFrame:
    """Compute the maximum ``payment_type`` and, independently, the maximum ``payment_installments`` per order."""
    return payments.groupBy("order_id").agg(*map(expr, _PAYMENT_AGGREGATES))


def enrich_orders(bronze: BronzeTables) -> DataFrame:
    """Repair every Bronze order and add the Silver columns from whichever other tables are provided.

    Items and payments are aggregated before they are joined. This avoids join fan-out between them and lets
    a very large order be reduced map-side.
    """
    orders = heal_orders(bronze[ORDERS])
    if CUSTOMERS in bronze:
        orders = join_customer_address(orders, bronze[CUSTOMERS])
    if ITEMS in bronze:
        orders = orders.join(
            _sum_items_by_order(bronze[ITEMS]), "order_id", "left"
        ).selectExpr(*orders.columns, *_ITEM_TOTALS)
    if PAYMENTS in bronze:
        orders = orders.join(payment_summary(bronze[PAYMENTS]), "order_id", "left")
    return orders


def cleaned_orders(bronze: BronzeTables) -> DataFrame:
    """Build the Silver table."""
    return enrich_orders(bronze).selectExpr(*SILVER_COLUMNS)


def cleaned_orders_sql(bronze_schema: str) -> str:
    """Return the SQL query that builds the Silver table from catalog tables.

    A view cannot know future hot keys, so all orders are salted. Each address is replicated to the salts used by
    its orders: one or two for a typical customer, all of them for a guest account.
    """
    return f"""
        WITH healed_orders AS (
            SELECT *, {_EVENT_TIME}, pmod(hash(order_id), {_VIEW_SALTS}) AS salt
            FROM (SELECT *, {", ".join(_ORDER_REPAIRS)} FROM (SELECT *, {_RESCUED} FROM {bronze_schema}.orders))
        ), item_sums AS (
            SELECT order_id, {", ".join(_ITEM_AGGREGATES)}
            FROM (SELECT *, {", ".join(_ITEM_REPAIRS)} FROM (SELECT *, {_RESCUED} FROM {bronze_schema}.items))
            GROUP BY order_id
        ), payment_summary AS (
            SELECT order_id, {", ".join(_PAYMENT_AGGREGATES)} FROM {bronze_schema}.payments GROUP BY order_id
        ), addresses AS (
            SELECT customer_id, salt, max(customer_state) AS customer_state, max(customer_city) AS customer_city
            FROM (SELECT DISTINCT customer_id, salt FROM healed_orders)
            JOIN {bronze_schema}.customers USING (customer_id)
            GROUP BY customer_id, salt
        )
        SELECT {", ".join(SILVER_COLUMNS)}
        FROM (
            SELECT *, {", ".join(_ITEM_TOTALS)}
            FROM healed_orders
            LEFT JOIN addresses USING (customer_id, salt)
            LEFT JOIN item_sums USING (order_id)
            LEFT JOIN payment_summary USING (order_id)
        )"""


def find_affected_orders(stored_orders: DataFrame, new_rows: BronzeTables) -> DataFrame:
    """Return the Bronze orders whose Silver row the new rows may change, with ``is_new`` marking new orders.

    A stored order is affected by a late-arriving item, payment or customer.
    """
    order_ids = union_all(
        new_rows[entity].select("order_id")
        for entity in (ITEMS, PAYMENTS)
        if entity in new_rows
    )
    affected = narrow(stored_orders, order_ids.distinct(), ["order_id"])
    if CUSTOMERS in new_rows:
        customer_ids = new_rows[CUSTOMERS].select("customer_id")
        candidates = prefilter(stored_orders, customer_ids, ["customer_id"])
        customer_orders = lookup_join(
            candidates, customer_ids, ["customer_id"], "left_semi", salt_by="order_id"
        )
        affected = affected.unionByName(customer_orders).distinct()
    return union_all(
        [
            affected.selectExpr("*", "false AS is_new"),
            new_rows[ORDERS].selectExpr("*", "true AS is_new"),
        ]
    )


def around(orders: DataFrame, bronze: BronzeTables) -> BronzeTables:
    """Restrict the Bronze tables to the given orders and their related rows.

    The min/max range of the orders' join keys is pushed down to the scans. Files are sorted by those keys, so when
    ids increase over time, data skipping avoids reading the rows of old orders.
    """
    join_keys = sorted({entity.link for entity in bronze})
    key_ranges = orders.agg(
        *(array(F.min(key), F.max(key)).alias(key) for key in join_keys)
    ).first()

    def filter_related(df: DataFrame, join_key: str) -> DataFrame:
        return narrow(
            df.filter(col(join_key).between(*key_ranges[join_key])), orders, [join_key]
        )

    return {
        entity: orders if entity == ORDERS else filter_related(df, entity.link)
        for entity, df in bronze.items()
    }


def _sum_items_by_order(items: DataFrame) -> DataFrame:
    return repair_items(items).groupBy("order_id").agg(*map(expr, _ITEM_AGGREGATES))
