"""Versioned manifests that track the data folders of each table.

A plain ``append`` duplicates rows when a job is retried, and a plain ``overwrite`` leaves the table unreadable if
it fails partway. Each write therefore goes to its own folder and is visible only once a manifest references it::

    _manifests/0000000007.json
    bronze_orders/<write id>/part-*.parquet
    schema_registry/<write id>/part-*.parquet

One small file commits all tables of a run atomically, on both HDFS and object stores. Only simultaneous commits
need a stronger guarantee: a rename that fails if the target exists, as on HDFS. Files are never deleted, so
active readers are unaffected.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from moraine.sources.folders import Location


class ConcurrentWriteError(RuntimeError):
    """Raised when another job modified the same table first. Nothing was committed, so it is safe to retry."""


class Manifest:
    """Named JSON ``entries`` from the latest manifest in a folder, plus any uncommitted changes."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = f"{folder}/_manifests"
        self._committed = self._newest()[1]
        self.entries = dict(self._committed)

    def commit(self) -> list[str]:
        """Commit the changed entries and return their names. Concurrent commits to other entries are preserved."""
        changed = {
            name: entry
            for name, entry in self.entries.items()
            if entry != self._committed.get(name)
        }
        while changed:
            version, latest_entries = self._newest()
            conflicts = [
                name
                for name in changed
                if latest_entries.get(name) != self._committed.get(name)
            ]
            if conflicts:
                raise ConcurrentWriteError(
                    f"another job changed {', '.join(conflicts)} during this run"
                )
            if self._file(version + 1).create_with(
                json.dumps(latest_entries | changed, indent=1)
            ):
                self._committed = dict(self.entries)
                break
        return list(changed)

    def _newest(self) -> tuple[int, dict[str, Any]]:
        file_name = Location(self._spark, self._folder).last_name("*.json")
        if file_name is None:
            return 0, {}
        version = int(file_name.removesuffix(".json"))
        return version, json.loads(self._file(version).read_text())

    def _file(self, version: int) -> Location:
        return Location(self._spark, f"{self._folder}/{version:010d}.json")
