"""Expressions over an event's shape: the sorted array of its top-level field names."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_except,
    concat_ws,
    expr,
    map_filter,
    sort_array,
    when,
)

from moraine.model import ENTITIES, Entity


def case_by_entity(
    build_expr: Callable[[Entity], str], entities: Sequence[Entity] = ENTITIES
) -> Column:
    """Build a CASE on ``entity`` with one ``build_expr`` branch per entity; unlisted entities yield null."""
    branches = " ".join(
        f"WHEN '{entity.name}' THEN {build_expr(entity)}" for entity in entities
    )
    return expr(f"CASE entity {branches} END")


def declared_field_names() -> Column:
    """Return the sorted field names declared in the schema of the row's ``entity``."""
    return case_by_entity(lambda entity: f"array{tuple(sorted(entity.field_names))}")


def is_declared(name: Column) -> Column:
    """Check whether the row's entity declares a field with this name."""
    return array_contains(declared_field_names(), name)


def missing_field_names() -> Column:
    """Return the declared field names that are missing from the event."""
    return array_except(declared_field_names(), "field_names")


def undeclared_field_names() -> Column:
    """Return the event's field names that are not in its entity's schema."""
    return array_except("field_names", declared_field_names())


def undeclared_fields() -> Column:
    """Return a map of the event's fields that have no Bronze column."""
    return map_filter("fields", lambda name, _: ~is_declared(name))


def join_sorted_names(names: Column | str) -> Column:
    """Sort names by code point and join them with commas; return an empty string if there are none."""
    return concat_ws(",", sort_array(names))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
