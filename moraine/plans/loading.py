"""Bronze load logic shared by the backlog job, the ingest stream and the backfill."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, substring_index

from moraine.functions.times import timestamp_literal, utc_now
from moraine.model import ENTITIES, Entity, field_owners
from moraine.operators import versions
from moraine.operators.bronze import bronze_rows, mark_loaded, find_duplicate_writes
from moraine.operators.events import filter_entity_files, route_files
from moraine.operators.joins import narrow, union_all, exclude_existing_keys
from moraine.operators.ordering import arrival_block, first_per_key, with_row_number
from moraine.operators.validation import (
    dead_letters,
    record_key,
    get_valid_events,
    validate,
)
from moraine.session import run_concurrently
from moraine.sources.folders import checkpoint, scratch_folder, stage
from moraine.sources.lakehouse import TABLE_COMPRESSION, BronzeTables, Lakehouse
from moraine.sources.landing import list_folder, with_bodies

# Folder and table sources assign arrival ids independently, so the id alone is not a unique key.
_FILE_IDENTITY = ("arrival_id", "file_name")

# Snapshot of the schema registry as of the last loaded file, used while the registry is ahead of the loads.
_LOADED_REGISTRY_TABLE = "schema_registry_as_loaded"


class ArrivalOrderError(ValueError):
    """Raised when an out-of-order file could have changed committed schema versions or deduplication results."""


class LoadResult(NamedTuple):
    """The result of a load: one ledger entry per file, and the rows inserted into each Bronze table."""

    ledger: DataFrame
    added: BronzeTables


def load_files(
    lake: Lakehouse, files: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> LoadResult:
    """Version, validate and load the files not yet recorded in ``file_ledger``. The caller must commit.

    Each body is parsed once. New keys go to the Bronze tables, failed files to ``dead_letters``, schema drift to
    ``drift_history``, every file's outcome to ``file_ledger``, and the latest schemas to ``schema_registry``.
    If ``entities`` is a subset, ``files`` must contain only those entities. A new file whose arrival id is not
    above its entity's high-water mark raises :class:`ArrivalOrderError`.
    """
    registry_df = lake.read(
        _LOADED_REGISTRY_TABLE
        if lake.has_written(_LOADED_REGISTRY_TABLE)
        else "schema_registry"
    )
    bronze = lake.bronze(entities)
    loaded_at = _assign_load_timestamp(lake)

    with scratch_folder(lake.spark) as temp_dir:
        files = _find_files_not_in_ledger(files, lake, "file_ledger", temp_dir)
        validated_df = validate(route_files(files), entities).selectExpr(
            *(
                "arrival_id",
                "file_name",
                "landed_at",
                "producer",
                "entity",
                "route",
                "schema_hash",
                "field_names",
            ),
            *(
                "reason",
                "field",
                "_rescued_data",
                "IF(reason IS NULL, NULL, body) AS body",
            ),
            *(field.name for field in field_owners(entities)),
        )
        staged_df, _ = run_concurrently(
            lake.spark,
            [
                lambda: stage(
                    versions.link_in_blocks(validated_df, arrival_block(files)),
                    temp_dir,
                    TABLE_COMPRESSION,
                ),
                lambda: _advance_high_water_marks(lake, files, ["loaded"]),
            ],
        )
        linked_df = staged_df.withColumn("record_key", record_key(entities))
        blocks_df, duplicates_df = run_concurrently(
            lake.spark,
            [
                lambda: checkpoint(versions.chain_blocks(linked_df, registry_df)),
                lambda: stage(find_duplicate_writes(linked_df, bronze), temp_dir),
            ],
        )
        versioned_df = versions.with_versions(linked_df, blocks_df)
        flagged_df = mark_loaded(versioned_df, duplicates_df)

        def append_bronze(entity: Entity) -> DataFrame:
            new_rows_df = bronze_rows(
                flagged_df.filter("is_loaded"), entity, loaded_at, col("version")
            )
            return lake.append(entity.bronze_table, new_rows_df, sort_by=[entity.link])

        ledger_df, _, _, _, *inserted_dfs = run_concurrently(
            lake.spark,
            [
                lambda: lake.append("file_ledger", _build_ledger_entries(flagged_df)),
                lambda: lake.append("dead_letters", dead_letters(linked_df)),
                lambda: lake.append(
                    "drift_history", versions.build_drift_log_entries(versioned_df)
                ),
                lambda: _save_loaded_registry(
                    lake, versions.apply_registry_changes(registry_df, blocks_df)
                ),
                *(partial(append_bronze, entity) for entity in entities),
            ],
        )
    return LoadResult(ledger_df, dict(zip(entities, inserted_dfs)))


def get_new_bronze_rows(
    files: DataFrame, bronze: BronzeTables, temp_dir: str
) -> BronzeTables:
    """Return the rows that loading the files would insert into the given Bronze tables, skipping schema versioning."""
    entities = list(bronze)
    columns = (
        "arrival_id",
        "entity",
        "record_key",
        "_rescued_data",
        *(field.name for field in field_owners(entities)),
    )
    deduped_df = stage(
        first_per_key(
            get_valid_events(files, entities).selectExpr(*columns),
            ["entity", "record_key"],
        ),
        temp_dir,
    )
    loaded_at = timestamp_literal(utc_now())
    null_version = lit(None).cast("int")
    return {
        entity: exclude_existing_keys(
            bronze_rows(deduped_df, entity, loaded_at, null_version),
            df,
            [entity.key.name],
        )
        for entity, df in bronze.items()
    }


def advance_registry(lake: Lakehouse, files: DataFrame) -> DataFrame:
    """Update only the schema registry, using files that are not yet loaded or versioned. The caller must commit.

    A later load assigns the same versions to these files without incrementing the registry version again.
    """
    registry_df = lake.read("schema_registry")

    def save_registry(new_files_df: DataFrame) -> DataFrame:
        blocks_df = versions.chain_blocks(
            versions.link_event_schemas(new_files_df), registry_df
        )
        return lake.replace(
            "schema_registry", versions.apply_registry_changes(registry_df, blocks_df)
        )

    with scratch_folder(lake.spark) as temp_dir:
        for ledger_table in ("file_ledger", "versioned_files"):
            files = _find_files_not_in_ledger(files, lake, ledger_table, temp_dir)
        tasks = [
            partial(save_registry, files),
            partial(lake.append, "versioned_files", files.select(*_FILE_IDENTITY)),
            partial(_advance_high_water_marks, lake, files, ["versioned", "loaded"]),
        ]
        if not lake.has_written(_LOADED_REGISTRY_TABLE):
            tasks.append(partial(lake.replace, _LOADED_REGISTRY_TABLE, registry_df))
        return run_concurrently(lake.spark, tasks)[0]


def find_unloaded_files(lake: Lakehouse, folder: str) -> DataFrame:
    """Return a landing folder's unloaded files, numbered by landing time and name. Only their bodies are retained."""
    keys = ["landed_at", "file_name"]
    return checkpoint(
        with_bodies(
            assign_arrival_ids(lake, list_folder(lake.spark, folder), keys, keys),
            folder,
        )
    )


def assign_arrival_ids(
    lake: Lakehouse, files: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return files whose ``keys`` are not in the ledger, numbered in ``order_by`` order after its last arrival id."""
    new_files_df = (
        exclude_existing_keys(files, lake.read("file_ledger"), keys)
        if lake.has("file_ledger")
        else files
    )
    numbered_df = with_row_number(new_files_df, [], order_by, "number")
    return numbered_df.selectExpr(
        f"number + {get_last_arrival_id(lake)}L AS arrival_id", *files.columns
    )


def get_last_arrival_id(lake: Lakehouse) -> int:
    """Return the highest arrival id in the ledger, or 0 if there is none."""
    return lake.read("file_ledger").agg(F.max("arrival_id")).first()[0] or 0


def check_high_water_mark(first_id: int | None, mark: int | None, label: str) -> None:
    """Raise :class:`ArrivalOrderError` if ``first_id`` is at or below the committed high-water mark."""
    if first_id is not None and mark is not None and first_id <= mark:
        raise ArrivalOrderError(
            f"arrival {first_id} came after {label} had reached {mark}; send it with a higher id"
        )


def get_last_load_time(lake: Lakehouse) -> datetime:
    """Return the ``_ingested_at`` of the latest load into the output folder, or ``datetime.min`` if there is none."""
    return datetime.fromisoformat(lake.note("last load") or datetime.min.isoformat())


def _assign_load_timestamp(lake: Lakehouse) -> Column:
    """Record and return the load timestamp. It increases even if the clock does not, so it can serve as a watermark."""
    loaded_at = max(utc_now(), get_last_load_time(lake) + timedelta(microseconds=1))
    lake.set_note("last load", loaded_at.isoformat())
    return timestamp_literal(loaded_at)


def _find_files_not_in_ledger(
    files: DataFrame, lake: Lakehouse, ledger_table: str, temp_dir: str
) -> DataFrame:
    """Return the files missing from a ledger, pruning ledger entries below the files' minimum arrival id.

    Files above the ledger's maximum id need no lookup. The rest are anti-joined once, on id and name only, and
    staged so that re-evaluating the result does not repeat the join with the ledger.
    """
    if not lake.has(ledger_table):
        return files
    min_arrival_id = files.agg(F.min("arrival_id")).first()[0]
    ledger_df = lake.read(ledger_table).filter(col("arrival_id") >= min_arrival_id)
    max_ledger_id = ledger_df.agg(F.max("arrival_id")).first()[0]
    if max_ledger_id is None:
        return files
    is_new = expr(
        f"arrival_id > {max_ledger_id}L OR arrival_id IS NULL OR file_name IS NULL"
    )
    new_df = files.filter(is_new)
    overlap_df = files.filter(~is_new)
    unmatched_df = stage(
        exclude_existing_keys(
            overlap_df.select(*_FILE_IDENTITY), ledger_df, _FILE_IDENTITY
        ),
        temp_dir,
    )
    return (
        new_df
        if unmatched_df.isEmpty()
        else new_df.unionByName(narrow(overlap_df, unmatched_df, _FILE_IDENTITY))
    )


def _build_ledger_entries(flagged_df: DataFrame) -> DataFrame:
    outcome_sql = (
        "CASE WHEN route != 'event' THEN route WHEN reason IS NOT NULL THEN 'rejected' "
        "WHEN is_loaded THEN 'loaded' ELSE 'duplicate' END"
    )
    return flagged_df.selectExpr(
        "arrival_id",
        "file_name",
        "landed_at",
        "entity",
        f"{outcome_sql} AS outcome",
        "IF(reason IS NULL, record_key, NULL) AS record_key",
        "version",
        "status",
    )


def _advance_high_water_marks(
    lake: Lakehouse, files: DataFrame, marks: Sequence[str]
) -> None:
    """Check each entity's files against its high-water marks, then advance ``marks[0]`` to the highest arrival id."""
    files_by_entity = filter_entity_files(files, ENTITIES).groupBy(
        substring_index("file_name", "_", 1)
    )
    for entity, first_id, last_id in files_by_entity.agg(
        F.min("arrival_id"), F.max("arrival_id")
    ).collect():
        for mark in marks:
            check_high_water_mark(
                first_id,
                lake.note(f"last {mark} arrival of {entity}"),
                f"the {mark} {entity}",
            )
        lake.set_note(f"last {marks[0]} arrival of {entity}", last_id)


def _save_loaded_registry(lake: Lakehouse, registry_df: DataFrame) -> None:
    """Save the registry after a load, keeping the highest version per entity.

    Loads and registry-only jobs process the same events, so the higher version is the more recent one.
    """
    if lake.has_written(_LOADED_REGISTRY_TABLE):
        combined_df = union_all(
            [
                lake.replace(_LOADED_REGISTRY_TABLE, registry_df),
                lake.read("schema_registry"),
            ]
        )
        registry_df = first_per_key(
            combined_df, ["entity"], "struct(-coalesce(version_no, 0), is_changed)"
        )
    lake.replace("schema_registry", registry_df)
