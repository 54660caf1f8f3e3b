"""Bronze layer transformations. Rows are deduplicated by key, keeping the first valid event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from moraine.functions.json_values import parse_rescued_data
from moraine.model import ENTITIES, TEXT, Entity
from moraine.operators.joins import sparse_left_join, bloom_prefilter, union_all
from moraine.sources.lakehouse import BronzeTables

# Payload column names across all entities. A payload excludes its entity's key and the envelope fields.
PAYLOAD_NAMES = sorted({name for entity in ENTITIES for name in entity.payload_names})

_IS_VALID = "route = 'event' AND reason IS NULL"
_EVENT_KEYS = ["entity", "arrival_id"]


def union_bronze_tables(bronze: BronzeTables) -> DataFrame:
    """Union the Bronze tables, adding ``entity`` and ``record_key``. Columns missing from a table are null."""
    return union_all(
        df.selectExpr(
            f"'{entity.name}' AS entity", f"{entity.key.name} AS record_key", "*"
        )
        for entity, df in bronze.items()
    )


def append_to_bronze(bronze: BronzeTables, new_rows: BronzeTables) -> BronzeTables:
    """Return each Bronze table unioned with its new rows."""
    return {entity: df.unionByName(new_rows[entity]) for entity, df in bronze.items()}


def find_first_writes(validated_events: DataFrame, bronze: BronzeTables) -> DataFrame:
    """Return the ``entity`` and ``arrival_id`` of the first valid event for each key not yet in Bronze."""
    keys = ["entity", "record_key"]
    valid_events = validated_events.filter(_IS_VALID)
    first_arrivals = valid_events.groupBy(*keys).agg(
        F.min("arrival_id").alias("arrival_id")
    )
    existing_keys = bloom_prefilter(
        union_bronze_tables(bronze).select(*keys), valid_events, keys
    )
    return first_arrivals.join(existing_keys, keys, "left_anti").select(*_EVENT_KEYS)


def find_duplicate_writes(
    validated_events: DataFrame, bronze: BronzeTables
) -> DataFrame:
    """Return the ``entity`` and ``arrival_id`` of valid events not selected by :func:`find_first_writes`."""
    valid_events = validated_events.filter(_IS_VALID).select(*_EVENT_KEYS)
    return valid_events.join(
        find_first_writes(validated_events, bronze), _EVENT_KEYS, "left_anti"
    ).distinct()


def mark_loaded(validated_events: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add ``is_loaded``, which is true for valid events not in ``duplicates`` (see :func:`find_duplicate_writes`).

    Only candidate duplicates are shuffled; all other rows reach Bronze from their original partitions.
    """
    flagged_events = sparse_left_join(
        validated_events, duplicates.withColumn("is_repeat", lit(True)), _EVENT_KEYS
    )
    return flagged_events.selectExpr(
        *validated_events.columns, f"{_IS_VALID} AND is_repeat IS NULL AS is_loaded"
    )


def bronze_rows(
    events: DataFrame, entity: Entity, ingested_at: Column, schema_version: Column
) -> DataFrame:
    """Project an entity's validated events onto the schema of its Bronze table."""
    return (
        events.filter(f"entity = '{entity.name}'")
        .withColumns({"_ingested_at": ingested_at, "_schema_version": schema_version})
        .selectExpr(
            *entity.field_names, "_rescued_data", "_ingested_at", "_schema_version"
        )
    )


def rescued_values(df: DataFrame) -> DataFrame:
    """Explode ``_rescued_data`` into one row per top-level ``field`` and its ``value``."""
    return df.filter("_rescued_data != '{}'").selectExpr(
        "*", f"explode({parse_rescued_data()}) AS (field, value)"
    )


def unpivot_columns(bronze: BronzeTables) -> DataFrame:
    """Unpivot declared columns into ``entity``, ``_ingested_at``, ``column_name``, ``is_text`` and string ``value``."""

    def build_stack_expr(entity: Entity) -> str:
        triples = (
            f"'{field.name}', {field.type == TEXT}, CAST({field.name} AS string)"
            for field in entity.fields
        )
        return f"stack({len(entity.fields)}, {', '.join(triples)}) AS (column_name, is_text, value)"

    return union_all(
        df.selectExpr(
            f"'{entity.name}' AS entity", "_ingested_at", build_stack_expr(entity)
        )
        for entity, df in bronze.items()
    )
