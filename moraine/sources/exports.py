"""Readers for the order history, from stored tables or the original CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from moraine.model import ENTITIES, SCHEMAS, Entity
from moraine.operators.ordering import with_row_number
from moraine.sources.lakehouse import Lakehouse

HistoryTables = dict[Entity, DataFrame]

# RFC 4180: quotes are escaped by doubling, and quoted fields may contain line breaks. A sentinel nullValue that
# never occurs in the data distinguishes quoted empty strings from missing fields.
_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "nullValue": "\0",
    "mode": "FAILFAST",
}


def read_history(lake: Lakehouse, csv_dir: str | None = None) -> HistoryTables:
    """Read the four history tables, from the ``history_<entity>.csv`` files or folders in ``csv_dir`` if given."""
    if csv_dir is None:
        return {entity: lake.read(entity.history_table) for entity in ENTITIES}
    return {
        entity: read_csv_export(
            lake.spark, f"{csv_dir}/{entity.history_table}.csv", entity
        )
        for entity in ENTITIES
    }


def read_csv_export(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    """Read a CSV export with its declared schema, matching columns by header and ignoring extra columns.

    If there is no ``line_no`` column, records are numbered by file path and position in the file. Multiline CSV
    files are not splittable, so a large export should be provided as a folder of files.
    """
    declared_schema = StructType.fromDDL(SCHEMAS[entity.history_table])
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    read_schema = StructType(
        [
            (
                declared_schema[name]
                if name in declared_schema.names
                else StructField(name, StringType())
            )
            for name in header
        ]
    )
    records = spark.read.options(**_CSV_OPTIONS, enforceSchema=False).csv(
        path, read_schema
    )
    if "line_no" not in header:
        records_with_position = records.select(
            *declared_schema.names[1:],
            "_metadata.file_path",
            monotonically_increasing_id().alias("place"),
        )
        records = with_row_number(
            records_with_position, [], ["file_path", "place"], "line_no"
        )
    return records.select(*declared_schema.names)
