"""Parse landed files and broker messages into events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    get,
    isnull,
    map_keys,
    md5,
    sort_array,
    split,
    substring_index,
    when,
)

from moraine.functions.json_values import parse_records
from moraine.model import ENTITIES, ENTITY_NAMES, Entity
from moraine.operators.sizing import repartition_if_small


def filter_entity_files(files: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Return the JSON files for the given entities, filtering only on file name to allow predicate pushdown."""
    prefix_predicate = " OR ".join(
        f"startswith(file_name, '{entity.name}_')" for entity in entities
    )
    return files.filter(f"({prefix_predicate}) AND endswith(file_name, '.json')")


def route_files(files: DataFrame) -> DataFrame:
    """Add each file's ``entity`` (its name up to the first underscore) and ``route``, and parse events.

    The route is the first match among 'ignored' (not a ``.json`` file), 'unknown_entity', 'unreadable'
    and 'event'. See :func:`_parse_bodies` for the event columns.
    """
    files_with_entity = repartition_if_small(files, "arrival_id").withColumn(
        "entity", substring_index("file_name", "_", 1)
    )
    is_json = col("file_name").endswith(".json")
    is_known_entity = col("entity").isin(ENTITY_NAMES)
    return _parse_bodies(
        files_with_entity,
        when(~is_json, "ignored").when(~is_known_entity, "unknown_entity"),
    )


def route_messages(messages: DataFrame) -> DataFrame:
    """Route ``(topic, value)`` rows like :func:`route_files`; the entity follows the topic's first underscore."""
    topic_suffix = get(split("topic", "_", 2), 1)
    messages_with_entity = messages.withColumns(
        {
            "entity": when(topic_suffix.isin(ENTITY_NAMES), topic_suffix),
            "body": col("value").cast("string"),
        }
    )
    return _parse_bodies(messages_with_entity, when(isnull("entity"), "unknown_entity"))


def read_events(files: DataFrame, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Return the files that parse as events, without validating them."""
    return route_files(filter_entity_files(files, entities)).filter(
        "records IS NOT NULL"
    )


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from re-evaluating its expression.

    Catalyst pushes a filter below a projection by inlining the projected expression. It cannot do so through
    a generator, so exploding a single-element array blocks the pushdown without changing the row count.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(name)))


def _parse_bodies(df: DataFrame, skip_reason: Column) -> DataFrame:
    """Parse each ``body`` as a single JSON object or as JSON Lines (one object per non-blank line).

    Adds ``route`` and the following columns, which are null for non-events:

    * ``records``: the key-value pairs of each object;
    * ``fields``: the keys of all objects, with values from the first object;
    * ``field_names`` and ``field_list``: the sorted keys, as an array and as a comma-separated string;
    * ``schema_hash``: a hash of ``field_list``, independent of values and their types.
    """
    extra_names = "array_except(flatten(transform(records, members -> map_keys(members))), map_keys(records[0]))"
    extra_fields = f"map_from_entries(transform({extra_names}, name -> struct(name, CAST(NULL AS string))))"
    fields = expr(
        f"IF(size(records) = 1, records[0], map_concat(records[0], {extra_fields}))"
    )
    route = coalesce(
        skip_reason, when(isnull("records"), "unreadable").otherwise("event")
    )
    return (
        with_column_no_pushdown(
            df, "records", when(isnull(skip_reason), expr(parse_records("body")))
        )
        .withColumns({"route": route, "fields": fields})
        .withColumn("field_names", sort_array(map_keys("fields")))
        .withColumn("field_list", array_join("field_names", ","))
        .withColumn("schema_hash", md5("field_list"))
    )
