"""Readers for the column metadata and view scripts of a live lakehouse, used by the lineage jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moraine.model import LAYERS, SCHEMAS


def read_script_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all ``.sql`` files in a folder as ``view_scripts`` rows."""
    files = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.sql"
    )
    return files.selectExpr("_metadata.file_path AS script_path", "value AS sql_text")


def read_spark_catalog(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Read column metadata for the three layers from the Spark catalog as ``catalog_columns`` rows.

    Spark only exposes this one table at a time. For a very large catalog, export its ``information_schema`` instead.
    """
    rows = [
        (layer, table.name, name, position, data_type)
        for layer in LAYERS
        for table in spark.catalog.listTables(prefix + layer)
        if not table.isTemporary
        for position, (name, data_type) in enumerate(
            spark.table(f"{prefix}{layer}.`{table.name}`").dtypes, start=1
        )
    ]
    return spark.createDataFrame(rows, SCHEMAS["catalog_columns"])
