"""Readers for the landing zone, which is either a table with one row per file or a folder of JSON files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    size,
    split,
    timestamp_seconds,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamReader

from moraine.model import SCHEMAS
from moraine.sources.folders import Location

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def stream_event_files(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``event_files`` table in the order its Parquet files were written."""
    if not Location(spark, path).is_folder():
        # Spark can only stream a single file if the path is a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = _stream_reader(spark).schema(SCHEMAS["event_files"])
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    ).parquet(path)


def watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream new files in a folder. Producers must move completed files in rather than write them in place."""
    return _stream_reader(spark).text(folder, wholetext=True, recursiveFileLookup=True)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_name`` and ``landed_at`` for a folder's top-level files, including empty ones.

    File contents are not read. As usual in Spark, names starting with a dot or an underscore are ignored.
    """
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    modified_millis = unix_millis("_metadata.file_modification_time").alias("millis")
    listing = _filter_top_level_files(
        files.select("_metadata.file_path", modified_millis), folder
    )

    # Scans skip empty files, but Spark's file index still includes them.
    paths = "\n".join(files.inputFiles())
    all_files = _filter_top_level_files(
        spark.range(1).select(explode(split(lit(paths), "\n")).alias("file_path")),
        folder,
    )
    if empty_files := [
        name for (name,) in all_files.join(listing, "file_name", "left_anti").collect()
    ]:
        empty_file_rows = [
            (Location(spark, f"{folder}/{name}").modified_millis(), name)
            for name in empty_files
        ]
        listing = listing.union(spark.createDataFrame(empty_file_rows, listing.schema))
    return listing.selectExpr(
        "file_name", f"{_EPOCH} + millis * INTERVAL 1 MILLISECOND AS landed_at"
    )


def with_bodies(listing: DataFrame, folder: str) -> DataFrame:
    """Add ``producer`` and ``body`` to :func:`list_folder` rows. Files older than the earliest row are not read."""
    min_epoch_seconds = listing.agg(
        F.min(expr(f"CAST(landed_at - {_EPOCH} AS decimal(20, 6))"))
    ).first()[0]
    files = listing.sparkSession.read.text(
        folder, wholetext=True, recursiveFileLookup=True
    )
    recent = files.filter(
        col("_metadata.file_modification_time")
        >= timestamp_seconds(lit(min_epoch_seconds))
    )
    bodies = _filter_top_level_files(
        recent.select("_metadata.file_path", "value"), folder
    )
    return listing.join(bodies, "file_name", "left").selectExpr(
        *listing.columns,
        "CAST(NULL AS string) AS producer",
        "coalesce(value, '') AS body",
    )


def read_event_lines(
    spark: SparkSession, folders: Sequence[str], entity_name: str
) -> DataFrame:
    """Read an entity's JSON Lines files, treating each line as a separate event file.

    The rows have no ``arrival_id``; the ``place`` column orders them by part number and line.
    """
    part_number = (
        r"try_cast(regexp_extract(_metadata.file_name, 'part-(\\d+)') AS bigint)"
    )
    return spark.read.text(list(folders)).selectExpr(
        f"'{entity_name}_' || _metadata.file_name AS file_name",
        f"{_EPOCH} + unix_millis(_metadata.file_modification_time) * INTERVAL 1 MILLISECOND AS landed_at",
        "'export' AS producer",
        "value AS body",
        f"array({part_number}, _metadata.file_block_start, monotonically_increasing_id()) AS place",
    )


def _stream_reader(spark: SparkSession) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    return spark.readStream.option("maxFileAge", "36500d")


def _filter_top_level_files(files: DataFrame, folder: str) -> DataFrame:
    """Keep only files directly under ``folder``, and replace ``file_path`` with ``file_name``."""
    # Recursive listing disables partition discovery on subfolders; their files are pruned here without being read.
    depth = sum(
        1 for part in Location(files.sparkSession, folder).uri().split("/") if part
    )
    name = expr("url_decode(replace(substring_index(file_path, '/', -1), '+', '%2B'))")
    return (
        files.filter(size(split("file_path", "/+")) == depth + 1)
        .withColumn("file_name", name)
        .drop("file_path")
    )
