from __future__ import annotations

import os

import pytest

from moraine.session import build_session
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import write_tables

# On small inputs, runtime is dominated by compiling code, zeroing large buffers and writing checksum files.
SMALL_DATA_SETTINGS = {
    "spark.driver.memory": "2g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.buffer.pageSize": "1m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.checkpoint.dir": str(scratch / "shared"),
        "spark.sql.warehouse.dir": str(scratch / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        **SMALL_DATA_SETTINGS,
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest generated lakehouse."""
    return _generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Return the path to a lakehouse with enough rows for model training."""
    return _generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a lakehouse of hand-written edge cases and return its path."""
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


def _generated_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
