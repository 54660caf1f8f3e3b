"""Casting events to their declared Bronze schemas and reporting validation errors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, when

from moraine.functions.json_values import to_json_object
from moraine.functions.shapes import case_by_entity, undeclared_fields
from moraine.functions.values import as_field
from moraine.model import ENTITIES, Entity, field_owners
from moraine.operators.events import (
    filter_entity_files,
    route_files,
    with_column_no_pushdown,
)


def validate(routed: DataFrame, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Add a typed column per declared field, the ``record_key``, the undeclared fields and the first validation error.

    The undeclared fields are returned both as the map ``rescued`` and as the JSON string ``_rescued_data``.
    ``reason`` is the first of 'unreadable', 'bad_type', 'too_long' and 'null_key' that applies, and ``field`` is
    the first column with that error. Both are null for valid events and for files with no known entity.
    """
    entities_by_field = field_owners(entities)
    raw_columns = {
        _raw_column_name(field.name): expr(
            f"IF(entity IN ({', '.join(map(repr, names))}), fields.{field.name}, NULL)"
        )
        for field, names in entities_by_field.items()
    }
    typed_columns = {
        field.name: expr(as_field(field, _raw_column_name(field.name)))
        for field in entities_by_field
    }
    route = col("route")
    unreadable = expr("array('unreadable', NULL)")
    error = when(route == "unreadable", unreadable).when(
        route == "event", case_by_entity(_first_error_sql, entities)
    )

    validated = with_column_no_pushdown(
        routed.withColumns(raw_columns).withColumns(typed_columns), "fault", error
    )
    return validated.select(
        *routed.columns,
        *typed_columns,
        get("fault", 0).alias("reason"),
        get("fault", 1).alias("field"),
        record_key(entities).alias("record_key"),
        undeclared_fields().alias("rescued"),
    ).withColumn("_rescued_data", expr(to_json_object("rescued")))


def record_key(entities: Sequence[Entity] = ENTITIES) -> Column:
    """Return an expression that selects the typed key column of each event's entity."""
    return case_by_entity(lambda entity: entity.key.name, entities)


def parse_and_validate_files(
    files: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Parse and validate the JSON files of the given entities."""
    return validate(route_files(filter_entity_files(files, entities)), entities)


def get_valid_events(
    files: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return the events that pass Bronze validation, including those with duplicate keys."""
    return parse_and_validate_files(files, entities).filter("reason IS NULL")


def dead_letters(validated: DataFrame) -> DataFrame:
    """Return the files that failed validation, with everything needed to repair and resend them."""
    return validated.filter("reason IS NOT NULL").select(
        "arrival_id",
        "entity",
        "file_name",
        "reason",
        "field",
        "landed_at",
        "producer",
        "body",
    )


def get_declared_fields(spark: SparkSession) -> DataFrame:
    """Return the data model as rows of ``entity``, ``declared_field``, ``type``, ``max_length`` and ``is_key``."""
    values_sql = ", ".join(
        f"('{entity.name}', '{field.name}', '{field.type}', {field.max_length or 'NULL'}, {field == entity.key})"
        for entity in ENTITIES
        for field in entity.fields
    )
    return spark.sql(
        f"VALUES {values_sql} AS declared(entity, declared_field, type, max_length, is_key)"
    )


def _raw_column_name(name: str) -> str:
    """Return the name of the column that holds a declared field's raw value, before casting."""
    return f"sent_{name}"


def _iter_validation_rules(entity: Entity) -> Iterator[tuple[str, str, str]]:
    """Yield the reason, field and SQL failure condition of each validation rule, in order of precedence."""
    for name in entity.field_names:
        yield "bad_type", name, f"{name} IS NULL AND {_raw_column_name(name)} IS NOT NULL"
    for field in entity.fields:
        if field.max_length:
            yield "too_long", field.name, f"length({field.name}) > {field.max_length}"
    yield "null_key", entity.key.name, f"{entity.key.name} IS NULL"


def _first_error_sql(entity: Entity) -> str:
    branches = (
        f"WHEN {condition} THEN array('{reason}', '{name}')"
        for reason, name, condition in _iter_validation_rules(entity)
    )
    return f"CASE {' '.join(branches)} END"
