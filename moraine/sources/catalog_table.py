"""Registration of lakehouse tables as external tables in the Spark catalog."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

_ROOT_PROPERTY = "moraine.root"


@dataclass(frozen=True)
class CatalogTable:
    """An external Parquet table over folders relative to ``root``. Never modifies a table it does not own."""

    spark: SparkSession
    name: str
    root: str

    def create(self, schema: str, folders: Sequence[str]) -> None:
        """Create the table if it does not exist and set its location to ``folders``."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema}) USING parquet OPTIONS (recursiveFileLookup true) "
            f"LOCATION {{location}} TBLPROPERTIES ('{_ROOT_PROPERTY}' = {{root}})",
            location=self._location(folders),
            root=self.root,
        )
        if not self.point_at(folders):
            raise ValueError(
                f"{self.name} exists and is not the table in {self.root}; choose another prefix"
            )

    def point_at(self, folders: Sequence[str]) -> bool:
        """Atomically update the table location. Return False if the table is missing or has a different root."""
        if not self.spark.catalog.tableExists(self.name):
            return False
        if (
            dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()).get(
                _ROOT_PROPERTY
            )
            != self.root
        ):
            return False
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {{location}}",
            location=self._location(folders),
        )
        return True

    def _location(self, folders: Sequence[str]) -> str:
        """Build a glob for ``folders``, grouping partitions by prefix because metastores limit location length."""
        values_by_prefix = defaultdict(list)
        for folder in folders:
            prefix, separator, value = folder.rpartition("=")
            values_by_prefix[prefix + separator].append(value)
        return f"{self.root}/{_combine_globs([prefix + _combine_globs(values) for prefix, values in values_by_prefix.items()])}"


def _combine_globs(patterns: Sequence[str]) -> str:
    return patterns[0] if len(patterns) == 1 else "{" + ",".join(patterns) + "}"
