"""Read and write lakehouse tables by name."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from moraine.functions.times import calendar_date
from moraine.model import ENTITIES, INPUT_SCHEMAS, SCHEMAS, Entity
from moraine.operators.joins import sparse_anti_join
from moraine.sources.catalog_table import CatalogTable
from moraine.sources.folders import Location, new_scratch_path
from moraine.sources.key_buckets import (
    BUCKET_COLUMN,
    DEFAULT_BUCKETS,
    KeyBuckets,
    parse_bucket_id,
)
from moraine.sources.manifest import Manifest

BronzeTables = dict[Entity, DataFrame]

# Maps each timestamp column that a table can be partitioned on to its date partition column.
DATE_PARTITION_COLUMNS = {
    "_ingested_at": "ingest_date",
    "emitted_at": "emit_date",
    "landed_at": "landing_date",
}

# Tables consist mostly of high-cardinality IDs and file names, which Spark's default codec, Snappy, barely compresses.
TABLE_COMPRESSION = "zstd"

_WRITE_OPTIONS = {
    "json": {
        "ignoreNullFields": False,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
    "parquet": {"compression": TABLE_COMPRESSION},
}


@dataclass
class _TableEntry:
    """Manifest metadata for a written table. Folder paths are relative to the output directory."""

    schema: str
    file_format: str = "parquet"
    extends_stored: bool = False
    folders: list[str] = field(default_factory=list)
    dated_by: str | None = None
    key: list[str] = field(default_factory=list)
    change_sets: list[str] = field(default_factory=list)
    buckets: int | None = None

    def columns(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema))

    def key_buckets(self) -> KeyBuckets:
        return KeyBuckets([self.columns()[name] for name in self.key], self.buckets)


class Lakehouse:
    """Read-only stored tables combined with the data that jobs have written since.

    ``data_dir`` contains the stored tables, each as a ``<name>.parquet`` file or folder. They are read in place
    and never modified, so appending to a large Bronze table writes only the new rows. All writes go to
    ``output_dir``; if it is omitted, they go to a new folder under ``spark.checkpoint.dir`` as a dry run.

    An instance reads a snapshot taken at its creation, plus its own writes. :meth:`commit` makes those writes
    visible to other readers atomically; a job that stops before committing leaves the tables unchanged.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None, output_dir: str | None = None
    ):
        if data_dir is not None and not Location(spark, data_dir).exists():
            raise FileNotFoundError(f"the data folder {data_dir} does not exist")
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = output_dir or new_scratch_path(spark)
        self._manifest = Manifest(spark, self.output_dir)

    def reopened(self) -> Lakehouse:
        """Return a new instance of this lakehouse at its latest commit."""
        return Lakehouse(self.spark, self.data_dir, self.output_dir)

    def stored_path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the table exists in ``data_dir`` or ``output_dir``."""
        return self.has_written(name) or bool(self._stored_paths(name))

    def has_written(self, name: str) -> bool:
        """Return whether the table has ever been written to in ``output_dir``."""
        return name in self._manifest.entries

    def folders(self, name: str, with_changes: bool = False) -> list[str]:
        """Return the paths of a table's written data, including its upsert change sets if ``with_changes`` is set."""
        table = self._table(name)
        return self._paths(table.folders + (table.change_sets if with_changes else []))

    def written_tables(self) -> list[str]:
        return [
            name for name in self._manifest.entries if not name.startswith("note: ")
        ]

    def read(
        self,
        name: str,
        days: Sequence[date | str] | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table with its declared schema. Input tables must exist; lakehouse-managed tables start out empty.

        ``days`` filters on the date partition column, with partition pruning, or on the ingestion date if the table
        is not date-partitioned. ``near`` is the DataFrame that the table will be joined with: a bucketed table
        prunes the buckets that match none of its keys.
        """
        table = self._table(name)
        if table is None:
            paths = (
                [self.stored_path(name)]
                if name in INPUT_SCHEMAS
                else self._stored_paths(name)
            )
            df = self.spark.read.schema(SCHEMAS[name]).parquet(*paths)
        elif table.dated_by:
            date_col = DATE_PARTITION_COLUMNS[table.dated_by]
            return _filter_by_days(
                self._scan_dated(name, table, table.folders), col(date_col), days
            ).drop(date_col)
        else:
            if table.buckets and near is not None:
                table.folders = table.key_buckets().folders_near(table.folders, near)
            df = self._current_rows(name, table, table.folders)
        return _filter_by_days(df, calendar_date("_ingested_at"), days)

    def bronze(
        self, entities: Sequence[Entity] = ENTITIES, near: DataFrame | None = None
    ) -> BronzeTables:
        """Read the Bronze tables for ``entities``, optionally pruning buckets to match the orders in ``near``."""
        return {
            entity: self.read(entity.bronze_table, near=near) for entity in entities
        }

    def append(
        self,
        name: str,
        df: DataFrame,
        dated_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append rows to a table and return the written rows.

        For a new table, setting ``dated_by`` to a key of :data:`DATE_PARTITION_COLUMNS` partitions this and all later
        appends by that column's date. Files are sorted by ``sort_by`` to enable data skipping for range filters.
        """
        table = self._table(name) or _TableEntry(
            df.schema.json(), extends_stored=not dated_by, dated_by=dated_by
        )
        return self._add_folder(name, table, df, sort_by)

    def replace(
        self,
        name: str,
        df: DataFrame,
        dated_by: str | None = None,
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite a table with ``df``, partitioned and sorted as in :meth:`append`, and return the written rows."""
        return self._add_folder(
            name,
            _TableEntry(df.schema.json(), file_format, dated_by=dated_by),
            df,
            sort_by,
        )

    def cluster(
        self, name: str, key: Sequence[str], num_buckets: int = DEFAULT_BUCKETS
    ) -> None:
        """Rewrite a table, including its stored rows, into :class:`KeyBuckets`. It stays bucketed until replaced."""
        df = self.read(name)
        self._add_buckets(
            name, _TableEntry(df.schema.json(), key=list(key), buckets=num_buckets), df
        )

    def compact(self, name: str, num_buckets: int = DEFAULT_BUCKETS) -> bool:
        """Compact a table's upserts and appends, and return whether there was anything to compact.

        An upserted table is split into ``num_buckets`` buckets on its first compaction. For a bucketed table, only
        buckets with new or changed rows are rewritten. Any other table keeps its stored rows and its first folder,
        which holds most of the data if the table was ever replaced; later appends are merged into one folder.
        """
        table = self._table(name)
        if table.buckets:
            return self._compact_buckets(name, table)
        if table.change_sets:
            self.cluster(name, table.key, num_buckets)
        elif len(table.folders) > 2:
            table.folders, appended_folders = table.folders[:1], table.folders[1:]
            self._add_folder(
                name,
                table,
                self._scan_folders(name, table, appended_folders).hint("rebalance"),
                (),
            )
        else:
            return False
        return True

    def upsert(self, name: str, changes: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert ``changes`` and return them as written. Expects at most one row per key; keys may contain nulls.

        A row whose optional ``is_deleted`` column is true deletes its key. Only the changes are written, and they
        are merged on read until :meth:`compact` is called, so a micro-batch never rewrites the table.
        """
        schema = (
            self.read(name).schema
            if self.has(name)
            else changes.drop("is_deleted").schema
        )
        table = self._table(name) or _TableEntry(schema.json(), extends_stored=True)
        if table.buckets and table.key != list(key):
            raise ValueError(
                f"{name} is in buckets of {', '.join(table.key)} and cannot be upserted by another key"
            )
        table.key = list(key)
        table.change_sets.append(
            self._write(
                name, changes.withColumn("change_no", lit(len(table.change_sets)))
            )
        )
        self._manifest.entries[name] = asdict(table)
        return self._scan(table.change_sets[-1:], changes.schema)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, commit, and return the written rows."""
        written = self.replace(name, df)
        self.commit()
        return written

    def note(self, key: str) -> Any:
        """Return the metadata value stored by :meth:`set_note`, or None if it is not set."""
        return self._manifest.entries.get(f"note: {key}")

    def set_note(self, key: str, value: Any) -> None:
        """Set a JSON metadata value, such as stream progress, that is committed atomically with the tables."""
        self._manifest.entries[f"note: {key}"] = value

    def commit(self) -> None:
        """Atomically publish all writes since the last commit, then update the registered catalog tables."""
        for name in self._manifest.commit():
            if catalog_name := self.note(f"catalog name of {name}"):
                self._catalog_table(name, catalog_name).point_at(
                    self._folders_in_root(name)
                )

    def expose(self, name: str, catalog_name: str) -> None:
        """Register a table in the Spark catalog and keep it in sync on later commits. The caller must commit.

        A catalog table has a single root, so stored rows are copied to the output directory once.
        """
        table = self._table(name)
        if table is None or table.extends_stored:
            self.replace(name, self.read(name))
        self._catalog_table(name, catalog_name).create(
            SCHEMAS[name], self._folders_in_root(name)
        )
        self.set_note(f"catalog name of {name}", catalog_name)

    def _catalog_table(self, name: str, catalog_name: str) -> CatalogTable:
        return CatalogTable(
            self.spark,
            catalog_name,
            Location(self.spark, f"{self.output_dir}/{name}").uri(),
        )

    def _folders_in_root(self, name: str) -> list[str]:
        return [folder.removeprefix(f"{name}/") for folder in self._table(name).folders]

    def _compact_buckets(self, name: str, table: _TableEntry) -> bool:
        appended_folders = [
            folder for folder in table.folders if parse_bucket_id(folder) is None
        ]
        pending = self._scan(appended_folders + table.change_sets, table.columns())
        if pending.isEmpty():
            return False
        affected_folders = table.key_buckets().folders_near(table.folders, pending)
        merged = self._current_rows(name, table, affected_folders)
        table.folders, table.change_sets = (
            sorted(set(table.folders) - set(affected_folders)),
            [],
        )
        self._add_buckets(name, table, merged)
        return True

    def _add_buckets(self, name: str, table: _TableEntry, df: DataFrame) -> None:
        folder = self._write(name, table.key_buckets().arrange(df), [BUCKET_COLUMN])
        table.folders += Location(self.spark, self.output_dir).names(
            f"{folder}/{BUCKET_COLUMN}=*"
        )
        # An empty table has no bucket partitions, but a catalog table still needs a location.
        table.folders = table.folders or [folder]
        self._manifest.entries[name] = asdict(table)

    def _current_rows(
        self, name: str, table: _TableEntry, folders: Sequence[str]
    ) -> DataFrame:
        paths = (
            self._stored_paths(name) if table.extends_stored else []
        ) + self._paths(folders)
        df = self.spark.read.load(
            paths, table.file_format, table.columns(), recursiveFileLookup=True
        )
        return self._with_changes(df, table) if table.change_sets else df

    def _add_folder(
        self, name: str, table: _TableEntry, df: DataFrame, sort_by: Sequence[str]
    ) -> DataFrame:
        partition_by = (
            [DATE_PARTITION_COLUMNS[table.dated_by]] if table.dated_by else []
        )
        for date_col in partition_by:
            # Rebalance to coalesce small date partitions and split large ones across multiple tasks and files.
            df = df.withColumn(date_col, calendar_date(table.dated_by)).hint(
                "rebalance", date_col
            )
        if sort_by:
            df = df.sortWithinPartitions(*partition_by, *sort_by)
        table.folders.append(self._write(name, df, partition_by, table.file_format))
        self._manifest.entries[name] = asdict(table)
        return self._scan_folders(name, table, table.folders[-1:])

    def _scan_folders(
        self, name: str, table: _TableEntry, folders: Sequence[str]
    ) -> DataFrame:
        if table.dated_by:
            return self._scan_dated(name, table, folders).drop(
                DATE_PARTITION_COLUMNS[table.dated_by]
            )
        return self._scan(folders, table.columns(), table.file_format)

    def _scan_dated(
        self, name: str, table: _TableEntry, folders: Sequence[str]
    ) -> DataFrame:
        schema = (
            table.columns()
            .add("write", "string")
            .add(DATE_PARTITION_COLUMNS[table.dated_by], "date")
        )
        df = self.spark.read.load(
            self._paths(folders),
            "parquet",
            schema,
            basePath=f"{self.output_dir}/{name}",
        )
        return df.drop("write")

    def _table(self, name: str) -> _TableEntry | None:
        entry = self._manifest.entries.get(name)
        return (
            _TableEntry(
                **{
                    key: deepcopy(entry[key])
                    for key in entry.keys() & _TableEntry.__annotations__
                }
            )
            if entry
            else None
        )

    def _scan(
        self, folders: Sequence[str], schema: StructType, file_format: str = "parquet"
    ) -> DataFrame:
        return self.spark.read.load(self._paths(folders), file_format, schema)

    def _stored_paths(self, name: str) -> list[str]:
        path = self.stored_path(name)
        return (
            [path]
            if self.data_dir is not None and Location(self.spark, path).exists()
            else []
        )

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [f"{self.output_dir}/{folder}" for folder in folders]

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> str:
        # Name the folder like a partition so that partition discovery reads multiple writes as one table.
        folder = f"{name}/{'write=' if partition_by else ''}{uuid.uuid4().hex}"
        writer = df.write.format(file_format).options(
            **_WRITE_OPTIONS.get(file_format, {})
        )
        writer.save(
            f"{self.output_dir}/{folder}", partitionBy=list(partition_by) or None
        )
        return folder

    def _with_changes(self, df: DataFrame, table: _TableEntry) -> DataFrame:
        schema = (
            table.columns().add("is_deleted", "boolean").add("change_no", "integer")
        )
        latest_changes = changes = self._scan(table.change_sets, schema)
        if len(table.change_sets) > 1:
            latest_record = max_by(struct(*changes.columns), "change_no").alias(
                "newest"
            )
            latest_changes = (
                changes.groupBy(*table.key).agg(latest_record).select("newest.*")
            )
        upserts = latest_changes.filter("is_deleted IS NOT TRUE").drop(
            "is_deleted", "change_no"
        )
        return sparse_anti_join(df, changes, table.key).unionByName(upserts)


def _filter_by_days(
    df: DataFrame, date_col: Column, days: Sequence[date | str] | None
) -> DataFrame:
    return (
        df
        if days is None
        else df.filter(date_col.isin([lit(str(day)).cast("date") for day in days]))
    )
