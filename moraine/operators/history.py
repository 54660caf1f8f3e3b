"""Reconstruct producer events from the four historical exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from moraine.functions.times import utc_now
from moraine.model import CUSTOMERS, ITEMS, MONEY, ORDERS, PAYMENTS, Entity
from moraine.operators.joins import lookup_join, union_all
from moraine.operators.ordering import first_per_key
from moraine.sources.exports import HistoryTables

Events = dict[Entity, DataFrame]


def get_first_records(history: HistoryTables, entity: Entity) -> DataFrame:
    """Deduplicate orders or customers by key, keeping the record with the lowest ``line_no``."""
    key = entity.key.name
    return first_per_key(history[entity].filter(f"{key} IS NOT NULL"), [key], "line_no")


def resolve_orders(history: HistoryTables) -> DataFrame:
    """Join each order's first record to its customer's address. ``is_kept`` is false if no customer matches."""
    customers = get_first_records(history, CUSTOMERS).withColumnRenamed(
        "line_no", "customer_line_no"
    )
    orders = get_first_records(history, ORDERS)
    joined = lookup_join(
        orders,
        customers,
        ["customer_id"],
        "left",
        salt_by="order_id",
        keyed_like=history[ORDERS],
    )
    return joined.selectExpr("*", "customer_line_no IS NOT NULL AS is_kept")


def history_events(history: HistoryTables, orders: DataFrame) -> Events:
    """Build each entity's events for the ``orders`` that :func:`resolve_orders` marked ``is_kept``.

    Each event has its declared fields, the originating ``order_id``, and a ``line_no`` that is unique within
    the entity. One customer event is emitted per order.
    """
    valid_orders = orders.filter("is_kept")
    items, payments = (
        lookup_join(
            history[entity],
            valid_orders.select("order_id"),
            ["order_id"],
            "left_semi",
            salt_by="line_no",
        )
        for entity in (ITEMS, PAYMENTS)
    )
    sources = {
        ORDERS: valid_orders,
        CUSTOMERS: valid_orders,
        ITEMS: items.withColumns(
            {
                "order_item_id": expr("order_id || '_' || order_item_id"),
                "price": col("price").cast(MONEY),
                "freight_value": col("freight_value").cast(MONEY),
            }
        ),
        PAYMENTS: payments.withColumn(
            "payment_id", expr("order_id || '_' || payment_sequential")
        ),
    }
    now = utc_now().isoformat(timespec="microseconds")
    return {
        entity: df.selectExpr(
            *dict.fromkeys(
                ["line_no", "order_id", entity.key.name, *entity.payload_names]
            ),
            f"'{now}+00:00' AS emitted_at",
            "1 AS schema_version",
        )
        for entity, df in sources.items()
    }


def serialize_events(events: Events) -> DataFrame:
    """Serialize each event's declared fields to a JSON ``body``, with ``entity``, ``record_key`` and ``line_no``.

    ``digest`` hashes only the key and payload, so it is stable across exports.
    """
    return union_all(
        df.selectExpr(
            f"'{entity.name}' AS entity",
            f"{entity.key.name} AS record_key",
            "line_no",
            f"md5(to_json(struct({entity.key.name}, {', '.join(entity.payload_names)}))) AS digest",
            f"to_json(struct({', '.join(entity.field_names)}), map('ignoreNullFields', 'false')) AS body",
        )
        for entity, df in events.items()
    )
