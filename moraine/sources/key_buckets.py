"""Hash partitioning by key, so that looking up a few keys scans only a few partitions.

Random IDs cannot be pruned by range, but can be pruned by hash. Buckets are regular Spark partitions rather than
``bucketBy`` files, which are read by one task each. Even a heavily skewed key is thus written and read in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructField

BUCKET_COLUMN = "key_bucket"
DEFAULT_BUCKETS = 256


@dataclass(frozen=True)
class KeyBuckets:
    """A bucketing spec that hashes the ``key`` columns into ``count`` buckets. Null keys are supported."""

    key: Sequence[StructField]
    count: int

    def __post_init__(self) -> None:
        if self.count < 1:
            raise ValueError("a table needs at least one bucket")

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the bucket column, rebalance on it, and sort each partition by bucket and key."""
        bucketed = df.withColumn(BUCKET_COLUMN, self._bucket()).hint(
            "rebalance", BUCKET_COLUMN
        )
        return bucketed.sortWithinPartitions(
            BUCKET_COLUMN, *(column.name for column in self.key)
        )

    def folders_near(self, folders: Sequence[str], keys: DataFrame) -> list[str]:
        """Prune ``folders`` to those that may contain ``keys``: matching buckets and all unbucketed folders."""
        bucket_ids = {
            None,
            *(bucket for (bucket,) in keys.select(self._bucket()).distinct().collect()),
        }
        return [folder for folder in folders if parse_bucket_id(folder) in bucket_ids]

    def _bucket(self) -> Column:
        # Cast keys to the table's types first, because equal numbers of different types hash differently.
        key_hash = xxhash64(
            *(col(column.name).try_cast(column.dataType) for column in self.key)
        )
        return pmod(key_hash, lit(self.count))


def parse_bucket_id(folder: str) -> int | None:
    """Return the bucket ID in a folder path, or None if the folder is unbucketed and may contain any key."""
    column, _, value = folder.rpartition("/")[2].partition("=")
    return int(value) if column == BUCKET_COLUMN else None
