"""Schema versioning: each change to an entity's schema, in arrival order, increments its version.

The version is a running count over all events of an entity, computed in three steps so that no task processes more
than one block of them:

1. :func:`link_in_blocks` compares consecutive events and counts changes within each block of arrivals;
2. :func:`chain_blocks` aggregates each block to one row and accumulates the counts, starting from the stored registry;
3. :func:`with_versions` joins each block's initial state back to its events.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    struct,
)

from moraine.functions.shapes import join_sorted_names
from moraine.model import ENTITY_NAMES, SCHEMAS
from moraine.operators.events import read_events
from moraine.operators.ordering import arrival_block, first_per_key
from moraine.sources.folders import stage


class VersioningResult(NamedTuple):
    """The events from :func:`with_versions` and the updated registry from :func:`apply_registry_changes`."""

    events: DataFrame
    registry: DataFrame


def version_events(
    files: DataFrame,
    registry: DataFrame | None = None,
    extra_columns: Sequence[str] = (),
    scratch: str | None = None,
) -> VersioningResult:
    """Assign a schema version to every event in the files, starting from a stored registry or an empty one.

    ``extra_columns`` names the file columns to pass through.
    """
    if registry is None:
        registry = (
            files.sparkSession.read.schema(SCHEMAS["schema_registry"])
            .parquet()
            .limit(0)
        )
    linked_events = stage(link_event_schemas(files, extra_columns), scratch)
    blocks = chain_blocks(linked_events, registry)
    return VersioningResult(
        with_versions(linked_events, blocks), apply_registry_changes(registry, blocks)
    )


def link_event_schemas(
    files: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`link_in_blocks` on files, keeping only each event's schema metadata and ``extra_columns``."""
    event_schemas = read_events(files).selectExpr(
        "arrival_id",
        "landed_at",
        "entity",
        "route",
        "schema_hash",
        "field_list",
        "field_names",
        *extra_columns,
    )
    return link_in_blocks(event_schemas, arrival_block(files))


def link_in_blocks(routed: DataFrame, block: Column) -> DataFrame:
    """Add ``block``, ``opens_block``, ``block_changes`` and ``replaced_names``.

    ``block_changes`` is the running count of schema changes within the block; ``replaced_names`` holds the previous
    field names when this event is such a change. ``field_names`` is set to null for an event that repeats the
    previous schema. Non-event files pass through without affecting the count.
    """
    block_window = Window.partitionBy("entity", "route", "block").orderBy("arrival_id")
    with_previous = routed.withColumn("block", block).withColumns(
        {
            "differs": lag("schema_hash").over(block_window) != col("schema_hash"),
            "names_before": lag("field_names").over(block_window),
        }
    )
    return with_previous.withColumn(
        "block_changes", count_if("differs").over(block_window)
    ).selectExpr(
        "* EXCEPT (differs, names_before, field_names)",
        "IF(NOT differs, NULL, field_names) AS field_names",
        "differs IS NULL AS opens_block",
        "IF(differs, names_before, NULL) AS replaced_names",
    )


def chain_blocks(linked_events: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute the preceding schema, first and last versions, and last schema change per entity and block."""
    # The registry has one row per entity, so this broadcasts at most four rows.
    stored_registry = broadcast(registry.filter(col("entity").isin(ENTITY_NAMES)))
    blocks = (
        linked_events.filter("field_names IS NOT NULL")
        .groupBy("entity", "block")
        .agg(
            min_by("schema_hash", "arrival_id").alias("first_hash"),
            max_by(
                struct("schema_hash", "field_names", "landed_at"), "arrival_id"
            ).alias("last_run"),
            F.max("block_changes").alias("changes"),
        )
        .join(stored_registry, "entity", "left")
    )
    entity_window = Window.partitionBy("entity").orderBy("block")
    return (
        blocks.withColumn("before", lag("last_run").over(entity_window))
        .selectExpr(
            "*", "coalesce(before.schema_hash, schema_hash) AS hash_before_block"
        )
        .selectExpr(
            "*", "changes + IF(first_hash <=> hash_before_block, 0, 1) AS raised_by"
        )
        .withColumn("raised_so_far", F.sum("raised_by").over(entity_window))
        .selectExpr(
            "entity",
            "block",
            "hash_before_block",
            "coalesce(before.field_names, array_compact(field_names), array()) AS names_before_block",
            "coalesce(version_no, 0) + raised_so_far - changes AS opening_version",
            "coalesce(version_no, 0) + raised_so_far AS closing_version",
            "IF(raised_by > 0, last_run, NULL) AS last_change",
        )
    )


def with_versions(linked_events: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``version``, ``is_change``, ``status`` and ``previous_names`` to any subset of the linked events.

    The status is 'DRIFT' for a schema change, but 'OK' for an entity's initial schema.
    """
    is_drift = (
        "IF(opens_block, hash_before_block != schema_hash, replaced_names IS NOT NULL)"
    )
    # Safe to broadcast: there are four entities and a fixed number of blocks, regardless of event volume.
    return linked_events.join(
        broadcast(blocks), ["entity", "block"], "left"
    ).selectExpr(
        *linked_events.columns,
        "IF(route = 'event', CAST(greatest(opening_version + block_changes, 1) AS int), NULL) AS version",
        f"route = 'event' AND coalesce({is_drift}, true) AS is_change",
        f"IF(route = 'event', IF({is_drift}, 'DRIFT', 'OK'), NULL) AS status",
        "IF(opens_block, names_before_block, replaced_names) AS previous_names",
    )


def apply_registry_changes(registry: DataFrame, blocks: DataFrame) -> DataFrame:
    """Upsert each entity's latest change into the registry, adding ``is_changed``. Other entities keep their row."""
    changes = blocks.filter("last_change IS NOT NULL").selectExpr(
        "entity",
        "last_change.schema_hash",
        "last_change.field_names",
        "CAST(greatest(closing_version, 1) AS int) AS version_no",
        "last_change.landed_at AS saved_at",
        "true AS is_changed",
        "-block AS age",
    )
    stored_registry = registry.withColumns({"is_changed": lit(False), "age": lit(1)})
    return first_per_key(changes.unionByName(stored_registry), ["entity"], "age").drop(
        "age"
    )


def drifts(versioned_events: DataFrame) -> DataFrame:
    """Return the drifted events with their added and dropped field names, both as arrays and as strings."""
    return (
        versioned_events.filter("field_names IS NOT NULL AND status = 'DRIFT'")
        .selectExpr(
            "*",
            "array_except(field_names, previous_names) AS added_names",
            "array_except(previous_names, field_names) AS dropped_names",
        )
        .withColumns(
            {
                "added": join_sorted_names("added_names"),
                "dropped": join_sorted_names("dropped_names"),
            }
        )
    )


def build_drift_log_entries(versioned_events: DataFrame) -> DataFrame:
    """Build one drift log row per drifted event."""
    parts = ", ".join(
        f"IF(size({part}_names) > 0, '{part}: ' || {part}, NULL)"
        for part in ("added", "dropped")
    )
    return drifts(versioned_events).selectExpr(
        "arrival_id",
        "entity",
        "version",
        "landed_at AS detected_at",
        "added",
        "dropped",
        f"concat_ws(' | ', {parts}) AS message",
    )


def get_schema_runs(versioned_events: DataFrame) -> DataFrame:
    """Return one row per entity and version, summarising its run of consecutive events with the same schema.

    ``before`` and ``after`` hold the previous and next runs.
    """
    runs = versioned_events.groupBy(
        "entity", "version", "schema_hash", "field_list"
    ).agg(
        count("*").alias("event_count"),
        F.min("arrival_id").alias("first_arrival_id"),
        F.max("arrival_id").alias("last_arrival_id"),
        min_by("landed_at", "arrival_id").alias("valid_from"),
    )
    # Versions are consecutive, so replicating each run to its two adjacent versions avoids a per-entity sort.
    replicated = runs.selectExpr(
        "entity", "version", "struct(*) AS run", "explode(array(-1, 0, 1)) AS distance"
    )
    with_adjacent_runs = replicated.groupBy("entity", expr("version + distance")).agg(
        *(
            expr(f"any_value(IF(distance = {offset}, run, NULL), true) AS {name}")
            for offset, name in ((1, "before"), (0, "run"), (-1, "after"))
        )
    )
    return with_adjacent_runs.filter("run IS NOT NULL").select(
        "run.*", "before", "after"
    )
