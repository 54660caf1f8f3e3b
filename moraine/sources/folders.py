"""Utilities for Hadoop-compatible file systems and the shared scratch directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toString()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this folder that matches a glob pattern, or None."""
        matches = self._system.globStatus(self._path.suffix(f"/{pattern}"))
        return matches[-1].getPath().getName() if matches else None

    def names(self, pattern: str) -> list[str]:
        """List the paths that match a glob pattern, relative to this folder."""
        matches = self._system.globStatus(self._path.suffix(f"/{pattern}")) or []
        return [
            "/".join(match.getPath().toString().split("/")[-1 - pattern.count("/") :])
            for match in matches
        ]

    def modified_millis(self) -> int:
        return self._system.getFileStatus(self._path).getModificationTime()

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def create_with(self, text: str) -> bool:
        """Atomically create this file with the given text. Return False if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self.exists() and self._system.rename(temp_path, self._path):
            return True
        if not self.exists():
            raise OSError(f"could not create {self.uri()}")
        return False


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir() or ""
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="moraine-")
    if not checkpoint_dir.startswith(Location(spark, shared_dir).uri()):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, which defaults to the shared directory."""
    return f"{parent or get_shared_dir(spark)}/moraine-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared directory and delete it recursively on exit."""
    path = new_scratch_path(spark)
    try:
        yield path
    finally:
        location = Location(spark, path)
        location._system.delete(location._path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint that survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(
    rows: DataFrame, scratch: str | None = None, compression: str | None = None
) -> DataFrame:
    """Materialize a DataFrame as Parquet under ``scratch`` or the shared directory, and read it back.

    Unlike a checkpoint, this allows column pruning, row group skipping and join planning based on the actual
    size. Without ``scratch``, the files are kept until the application exits, so they can back a lazy result.
    """
    path = new_scratch_path(rows.sparkSession, scratch)
    rows.write.parquet(path, compression=compression)
    if scratch is None:
        location = Location(rows.sparkSession, path)
        location._system.deleteOnExit(location._path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
