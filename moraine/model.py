"""The four e-commerce entities and the declared schemas of the lakehouse tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

TEXT = "string"
COUNT = "int"
MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
TIME = "timestamp_ntz"

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Field:
    """A declared event field, which is also a typed Bronze column."""

    name: str
    type: str
    max_length: int | None = None


# Fields common to every event, regardless of entity.
ENVELOPE_FIELDS = (Field("emitted_at", TIME), Field("schema_version", COUNT))

# Metadata columns added to each Bronze row at ingestion.
LOAD_COLUMNS = (
    Field("_rescued_data", TEXT),
    Field("_ingested_at", TIME),
    Field("_schema_version", COUNT),
)


@dataclass(frozen=True)
class Entity:
    """An event type, defined by its record key and payload fields."""

    name: str
    key: Field
    payload: tuple[Field, ...]

    @property
    def fields(self) -> tuple[Field, ...]:
        return (self.key, *self.payload, *ENVELOPE_FIELDS)

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def payload_names(self) -> list[str]:
        return [field.name for field in self.payload]

    @property
    def link(self) -> str:
        """The join key that Silver uses to look up this entity's rows."""
        return "order_id" if "order_id" in self.field_names else self.key.name

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def history_table(self) -> str:
        return f"history_{self.name}"

    @property
    def bronze_schema(self) -> str:
        return ", ".join(
            f"{field.name} {field.type}" for field in (*self.fields, *LOAD_COLUMNS)
        )


_ORDER_ID = Field("order_id", TEXT, 255)
_CUSTOMER_ID = Field("customer_id", TEXT, 255)

ORDERS = Entity("orders", _ORDER_ID, (_CUSTOMER_ID, Field("order_status", TEXT, 50)))
CUSTOMERS = Entity(
    "customers",
    _CUSTOMER_ID,
    (Field("customer_state", TEXT, 50), Field("customer_city", TEXT, 255)),
)
ITEMS = Entity(
    "items",
    Field("order_item_id", TEXT, 255),
    (_ORDER_ID, Field("price", MONEY), Field("freight_value", MONEY)),
)
PAYMENTS = Entity(
    "payments",
    Field("payment_id", TEXT, 255),
    (_ORDER_ID, Field("payment_type", TEXT, 50), Field("payment_installments", COUNT)),
)
ENTITIES = (ORDERS, CUSTOMERS, ITEMS, PAYMENTS)
ENTITY_NAMES = [entity.name for entity in ENTITIES]


def field_owners(entities: Sequence[Entity] = ENTITIES) -> dict[Field, list[str]]:
    """Map each distinct field to the names of the entities that declare it."""
    entities_by_field: dict[Field, list[str]] = {}
    for entity in entities:
        for field in entity.fields:
            entities_by_field.setdefault(field, []).append(entity.name)
    return entities_by_field


_CATALOG_SCHEMA = "table_schema string, table_name string, column_name string, ordinal_position int, data_type string"
_SCRIPTS_SCHEMA = "script_path string, sql_text string"

# Source tables supplied by upstream systems. A job that reads one fails if it is missing.
INPUT_SCHEMAS = {
    "event_files": "arrival_id bigint, file_name string, landed_at timestamp_ntz, producer string, body string",
    "history_orders": "line_no bigint, order_id string, customer_id string, order_status string",
    "history_customers": "line_no bigint, customer_id string, customer_state string, customer_city string",
    "history_items": (
        "line_no bigint, order_id string, order_item_id bigint, price decimal(14,4), freight_value decimal(12,2)"
    ),
    "history_payments": (
        "line_no bigint, order_id string, payment_sequential bigint, payment_type string, payment_installments int"
    ),
    "catalog_columns": _CATALOG_SCHEMA,
    "view_scripts": _SCRIPTS_SCHEMA,
    "report_columns": _CATALOG_SCHEMA,
    "report_scripts": _SCRIPTS_SCHEMA,
}

# State tables that jobs update incrementally or resume from. In a new lakehouse they read as empty.
STATE_SCHEMAS = {
    **{entity.bronze_table: entity.bronze_schema for entity in ENTITIES},
    "schema_registry": (
        "entity string, schema_hash string, field_names array<string>, version_no int, saved_at timestamp_ntz"
    ),
    "file_ledger": (
        "arrival_id bigint, file_name string, landed_at timestamp_ntz, entity string, outcome string, "
        "record_key string, version int, status string"
    ),
    "silver_cleaned_orders": (
        "order_id string, customer_state string, customer_city string, order_status string, "
        "item_count bigint, total_value decimal(28,2), freight_value decimal(28,2), payment_type string, "
        "payment_installments int, event_timestamp timestamp_ntz, loyalty_tier string, "
        "is_burst_event boolean, schema_version int, _ingested_at timestamp_ntz"
    ),
}

SCHEMAS = INPUT_SCHEMAS | STATE_SCHEMAS
