"""Table maintenance for an output folder, to be scheduled separately from the loads and streams that write to it."""

from __future__ import annotations

from pyspark.sql import SparkSession

from moraine.model import ENTITIES
from moraine.sources.folders import Location
from moraine.sources.key_buckets import BUCKET_COLUMN, DEFAULT_BUCKETS
from moraine.sources.lakehouse import Lakehouse


def cluster_bronze(
    spark: SparkSession, data_dir: str, output_dir: str, buckets: int = DEFAULT_BUCKETS
) -> list[str]:
    """Rewrite the Bronze tables bucketed by their Silver join key, and return the table names.

    Later batches read only the item, payment and customer buckets for the orders they affect, and
    :func:`compact_tables` maintains the bucketing. This is worthwhile when a batch has fewer orders than there are
    buckets.
    """
    lake = Lakehouse(spark, data_dir, output_dir)
    for entity in ENTITIES:
        lake.cluster(entity.bronze_table, [entity.link], buckets)
    lake.commit()
    return [entity.bronze_table for entity in ENTITIES]


def compact_tables(
    spark: SparkSession, data_dir: str, output_dir: str, buckets: int = DEFAULT_BUCKETS
) -> list[str]:
    """Compact the small appends and upserts of every table, and return the names of the compacted tables.

    An upserted table is partitioned into key ``buckets`` once; after that, only changed buckets are rewritten.
    If another job modifies one of them concurrently, the later commit fails and can safely be retried.
    """
    lake = Lakehouse(spark, data_dir, output_dir)
    compacted = [name for name in lake.written_tables() if lake.compact(name, buckets)]
    lake.commit()
    return compacted


def unused_folders(spark: SparkSession, data_dir: str, output_dir: str) -> list[str]:
    """List the folders that no table references any more, so that a storage retention policy can expire them.

    Nothing is deleted here: an active reader may still need an old folder, and a running job an uncommitted one.
    """
    lake = Lakehouse(spark, data_dir, output_dir)
    tables = lake.written_tables()
    root = Location(spark, output_dir)
    write_folders = {folder for name in tables for folder in root.names(f"{name}/*")}
    bucket_folders = {
        folder
        for name in tables
        for folder in root.names(f"{name}/*/{BUCKET_COLUMN}=*")
    }
    unbucketed_folders = write_folders - {
        folder.rpartition("/")[0] for folder in bucket_folders
    }
    existing_paths = {
        f"{output_dir}/{folder}" for folder in unbucketed_folders | bucket_folders
    }
    return sorted(
        existing_paths.difference(
            *(lake.folders(name, with_changes=True) for name in tables)
        )
    )
