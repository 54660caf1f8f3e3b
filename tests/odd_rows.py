"""Edge-case tables for a small test lakehouse. All rows, including the corrupted ones, are synthetic."""

from __future__ import annotations

from hashlib import md5

from tests.support import at_minute, make_event_files

MINUTES_PER_WEEK = 7 * 24 * 60


def order(key, customer_key="c1", **overrides):
    return {
        "order_id": key,
        "customer_id": customer_key,
        "order_status": "created",
        **_envelope(),
        **overrides,
    }


def customer(key, state="AA", **overrides):
    return {
        "customer_id": key,
        "customer_state": state,
        "customer_city": "vila",
        **_envelope(),
        **overrides,
    }


def item(key, order_key="o1", price=10, **overrides):
    return {
        "order_item_id": key,
        "order_id": order_key,
        "price": price,
        "freight_value": 1.5,
        **_envelope(),
        **overrides,
    }


def payment(key, order_key="o1", **overrides):
    return {
        "payment_id": key,
        "order_id": order_key,
        "payment_type": "card",
        "payment_installments": 1,
        **_envelope(),
        **overrides,
    }


def without_field(field_name, event):
    return {key: value for key, value in event.items() if key != field_name}


def _envelope():
    return {"emitted_at": "2025-03-29T00:00:00+00:00", "schema_version": 1}


_EVENT_FILES = make_event_files(
    ("orders", order("n1", "late")),
    (
        "orders",
        order(
            "n2", None, loyalty_tier=2, original_timestamp="2025-03-09T02:30:00-03:00"
        ),
    ),
    ("orders", order("n1", "c1", order_status=None)),
    ("orders", order("o1")),
    ("orders", order("x" * 256)),
    ("orders", order(None, order_status="s" * 51)),
    ("orders", order("n3", emitted_at="2025-02-30T10:00:00")),
    (
        "orders",
        order("n3", emitted_at="2025-03-30 02:30:00.25+05:30", schema_version="2.5"),
    ),
    ("orders", order(77, "", order_status="📦" * 50)),
    (
        "orders",
        order(
            "ghost",
            "c2",
            **{"trace.id": 1161079623309639151260, "país": {"a": [1, "b", None]}},
        ),
    ),
    ("orders", "{}"),
    ("orders", '{"order_id": "m1"}\r\n\n{"order_id": "m2", "batch_no": 2}\n'),
    ("orders", '{"order_id": "m3"}\n{"order_id": '),
    ("orders", '{\n  "order_id": "first",\n  "order_id": "pretty",\n  "score": NaN\n}'),
    ("orders_1_o2.json", '{"order_id": "o2"} retry'),
    ("orders_1_n3.json", '[{"order_id": "n3"}]'),
    ("orders_.json", None),
    ("orders_1_.json", ""),
    ("orders_1_a_b.json", "upstream timed out"),
    ("Orders_1_a.json", order("skipped")),
    ("orders.json", order("skipped")),
    ("orders_1_a.JSON", order("skipped")),
    ("_1_a.json", order("skipped")),
    (
        "items",
        item(
            "o1_9", price="12.345", burst_flag=" Ye ", emitted_at="2025-03-29T10:00:00Z"
        ),
    ),
    (
        "items",
        item(
            "o1_10", price=-0.005, burst_flag=1, emitted_at="2025-03-29T10:04:59.999999"
        ),
    ),
    ("items", item("o1_11", None, burst_flag="on", emitted_at="2025-03-29T10:10:00")),
    (
        "items",
        without_field(
            "price", item("n1_1", "n1", item_price="7.5", burst_flag="maybe")
        ),
    ),
    (
        "items",
        without_field(
            "price",
            item(
                "n1_2",
                "n1",
                item_price="n/a",
                burst_flag=True,
                emitted_at="2025-03-29T10:05:00",
            ),
        ),
    ),
    (
        "items",
        without_field(
            "price",
            item("n1_3", "n1", item_price=None, burst_flag=True, emitted_at=None),
        ),
    ),
    ("items", item("n1_4", "n1", price="NaN", item_price=3)),
    ("items", item("n1_5", "n1", price=True)),
    ("items", item("n1_6", "n1", price=1e16)),
    ("items", item("n1_7", {"code": 7}, price="12,50")),
    ("items", item("o1_1", price=11, freight_value=None)),
    ("items", item("never_1", "never")),
    ("customers", customer("late", "s" * 51)),
    (
        "customers",
        without_field("customer_city", customer("late", "BB", city_name="porto")),
    ),
    (
        "customers",
        without_field("customer_city", customer("late", "CC", city_name="p" * 256)),
    ),
    ("customers", customer("c1")),
    ("customers", customer("", 10)),
    ("payments", payment("n1_1", "n1", payment_installments=2147483648)),
    (
        "payments",
        without_field(
            "payment_installments", payment("n1_1", "n1", installments="2.5")
        ),
    ),
    ("payments", payment("o1_3", payment_type="a")),
    ("payments", payment("p1_1", "p1")),
    ("orders", order("p1", "c3")),
    ("payments", payment("p1_2", "p1", payment_type=None)),
    ("payments", payment("p1_2", "p1")),
    ("payments", payment("p1_3", "p1")),
    minutes_apart=31,
)


def _bronze_metadata(
    ingested_minute, rescued_data="{}", emitted_minute=-3 * MINUTES_PER_WEEK
):
    """Return the event envelope and ingestion metadata values for a Bronze row."""
    return (
        None if emitted_minute is None else at_minute(emitted_minute),
        1,
        rescued_data,
        at_minute(ingested_minute),
        1,
    )


_BRONZE = {
    "bronze_orders": [
        (
            "o1",
            "c1",
            "created",
            *_bronze_metadata(
                -2 * MINUTES_PER_WEEK,
                '{"loyalty_tier": "silver", "loyalty_tier": " Gold"}',
            ),
        ),
        (
            "o2",
            "late",
            None,
            *_bronze_metadata(
                -2 * MINUTES_PER_WEEK,
                '{"original_timestamp": "2025-04-01 02:30:00.5+02:00", "a": [1]}',
            ),
        ),
        (
            "o3",
            None,
            "",
            *_bronze_metadata(
                -MINUTES_PER_WEEK,
                '{"original_timestamp": "2025-02-30T10:00:00", "loyalty_tier": ""}',
                None,
            ),
        ),
        (
            "o4",
            "c2",
            "shipped",
            *_bronze_metadata(
                -MINUTES_PER_WEEK,
                '{"loyalty_tier": {"b": 1, "a": "x y"}, "original_timestamp": null}',
            ),
        ),
        ("o5", "c1", "shipped", *_bronze_metadata(-0.01, '["loyalty_tier"]', 5)),
        (
            "o6",
            "unknown",
            "shipped",
            *_bronze_metadata(0, '{"loyalty_tier": "unassigned"} trailing'),
        ),
        (
            "",
            "c3",
            "shipped",
            *_bronze_metadata(
                0,
                '{"loyalty_tier": "unassigned", "original_timestamp": "2025-01-01T00:00:00"}',
                None,
            ),
        ),
    ],
    "bronze_customers": [
        ("c1", "AA", "vila", *_bronze_metadata(-2 * MINUTES_PER_WEEK)),
        ("c2", "aa ", None, *_bronze_metadata(-1, '{"zip": "00696"}')),
        (
            "c3",
            None,
            "東の町 📦",
            *_bronze_metadata(-3 * MINUTES_PER_WEEK, '{"zip": 696}', None),
        ),
        ("idle", "", "", *_bronze_metadata(-MINUTES_PER_WEEK, "{ }")),
    ],
    "bronze_items": [
        (
            "o1_1",
            "o1",
            "10.00",
            "1.50",
            *_bronze_metadata(-2 * MINUTES_PER_WEEK, '{"item_price": 99}'),
        ),
        (
            "o1_2",
            "o1",
            None,
            None,
            *_bronze_metadata(-1, '{"item_price": "20.005", "burst_flag": "TRUE"}'),
        ),
        (
            "o2_1",
            "o2",
            None,
            "0.00",
            *_bronze_metadata(
                -2 * MINUTES_PER_WEEK + 0.51, '{"Price": 5, "burst_flag": "off"}'
            ),
        ),
        (
            "o4_1",
            "o4",
            "-0.05",
            "2.00",
            *_bronze_metadata(-MINUTES_PER_WEEK, '{"burst_flag": 1}'),
        ),
        (
            "o5_1",
            "o5",
            None,
            None,
            *_bronze_metadata(-1, '{"item_price": 1e16, "burst_flag": "t"}'),
        ),
        ("o6_1", "o6", "500.00", None, *_bronze_metadata(-1, "not json")),
        (
            "ghost_1",
            "ghost",
            None,
            "3.00",
            *_bronze_metadata(-1, '{"item_price": 4.5, "burst_flag": null}'),
        ),
        ("_1", None, "0.00", "1.00", *_bronze_metadata(-1)),
    ],
    "bronze_payments": [
        ("o1_1", "o1", "voucher", 1, *_bronze_metadata(-1)),
        ("o1_2", "o1", "card", 6, *_bronze_metadata(-MINUTES_PER_WEEK)),
        ("o2_1", "o2", "é-cheque", None, *_bronze_metadata(-MINUTES_PER_WEEK)),
        ("o2_2", "o2", "zcash", None, *_bronze_metadata(-MINUTES_PER_WEEK)),
        ("ghost_1", "ghost", None, 2, *_bronze_metadata(-1)),
        ("_1", None, "", 1, *_bronze_metadata(-1)),
    ],
}

_HISTORY = {
    "history_orders": [
        (2, "o1", "c1", "created"),
        (3, "o1", "c2", "changed"),
        (5, "o4", "c2", ' a "quoted",\nline \\ '),
        (6, "o2", "late", "created"),
        (7, "o3", None, ""),
        (8, None, "c1", None),
        (9, "h1", "long", "created"),
        (10, "h2", "c1", "s" * 51),
    ],
    "history_customers": [
        (2, "c1", "AA", "vila"),
        (3, "c1", "ZZ", "moved"),
        (4, "c2", "aa ", ""),
        (5, None, "AA", None),
        (6, "long", "s" * 51, None),
        (7, "idle", None, None),
    ],
    "history_items": [
        (2, "o1", 1, "9.9950", "1.50"),
        (3, "o1", 1, "5.0000", None),
        (4, "o1", 2, "20.0100", None),
        (5, "o4", 1, "-0.0550", None),
        (6, "o4", None, "1.0000", "1.00"),
        (7, "o2", 1, None, None),
        (8, "nowhere", 1, "1.0000", None),
        (9, None, 1, "1.0000", None),
        (10, "h1", 1, None, None),
    ],
    "history_payments": [
        (2, "o1", 1, "voucher", 2),
        (3, "o1", None, None, None),
        (4, "o3", 1, "card", 1),
    ],
}


def _fingerprint_and_fields(*field_names):
    return md5(",".join(sorted(field_names)).encode()).hexdigest(), list(field_names)


_METADATA = {
    "schema_registry": [
        ("orders", *_fingerprint_and_fields(*order("")), None, None),
        (
            "items",
            *_fingerprint_and_fields("price", "order_id", "gone"),
            7,
            at_minute(-5),
        ),
        ("payments", None, [], None, None),
        (
            "visits",
            "stale",
            ["record_id", None, "zone_v2", "zone_v2", "_ingested_at"],
            2,
            at_minute(-0.0001),
        ),
        ("echo", *_fingerprint_and_fields("a"), 3, None),
        ("lonely", *_fingerprint_and_fields("a"), 2, None),
    ],
    "catalog_columns": [
        ("bronze", "visits", "record_id", 1, "character varying"),
        ("bronze", "visits", "zone", 4, "character varying[]"),
        ("bronze", "visits", "amount", 4, "numeric"),
        ("bronze", "visits", "preço (R$)", 2, "timestamp without time zone"),
        ("bronze", "visits", "_ingested_at", 9, "timestamp with time zone"),
        ("bronze", "payments", "payment_id", 1, "text"),
        ("silver", "a", "zone", 1, "CHARACTER VARYING"),
        ("gold", "last", "zone", 1, "text"),
        ("gold", "quiet", "zone", 1, "text"),
        ("Gold", "other", "zone", 1, "text"),
        ("mart", "m", "zone", 1, "text"),
    ],
    "view_scripts": [
        (
            "a.sql",
            "GRANT ON bronze.early; create view silver.a AS SELECT zone, net_amount FROM bronze.visits",
        ),
        (
            "a.sql",
            "GRANT ON bronze.early; create view silver.a AS SELECT zone, net_amount FROM bronze.visits",
        ),
        (
            "old_a.sql",
            'Create Or Replace View \r\n silver.a AS SELECT "preço (R$)", zone FROM bronze.visits, silver.a',
        ),
        (
            "b.sql",
            "CREATE VIEW silver.b AS FROM silver.a, bronze.items CREATE VIEW silver.c AS FROM silver.b -- silver.d",
        ),
        (
            "d.sql",
            "CREATE VIEW silver.d AS FROM silver.c; CREATE MATERIALIZED VIEW gold.mv AS FROM bronze.payments",
        ),
        (
            "e.sql",
            "CREATE VIEW gold.last AS FROM silver.d, SILVER.A, old_gold.x, wh.bronze.limits, égold.y, gold.zé",
        ),
        (
            "f.sql",
            "CREATE VIEW bronze.echo AS FROM silver.b CREATE VIEW mart.m AS FROM bronze.echo, silver.b",
        ),
        (
            "g.sql",
            "CREATE VIEW unqualified AS FROM bronze.items CREATE  VIEW gold.two_blanks AS FROM bronze.items",
        ),
        ("h.sql", "CREATE VIEW gold.quiet AS FROM bronze.orders"),
        ("empty.sql", ""),
        ("null.sql", None),
    ],
}

EDGE_CASE_TABLES = {"event_files": _EVENT_FILES, **_BRONZE, **_HISTORY, **_METADATA}
