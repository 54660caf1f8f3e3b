"""Helpers for building small test lakehouses and comparing results."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from moraine.definitions import expand_definitions
from moraine.model import ENTITIES, INPUT_SCHEMAS, SCHEMAS

TEST_EPOCH = datetime(2025, 3, 29)
STORED_TABLES = [
    *INPUT_SCHEMAS,
    "schema_registry",
    *(entity.bronze_table for entity in ENTITIES),
]

# Columns that hold run timestamps, JSON with unspecified formatting, or file counts.
NONDETERMINISTIC_COLUMNS = {
    "_ingested_at",
    "latest_activity_at",
    "_rescued_data",
    "json_value",
    "value",
    "file_count",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(14,4)": pa.decimal128(14, 4),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def at_minute(minutes: float) -> datetime:
    """Return ``TEST_EPOCH`` offset by the given number of minutes."""
    return TEST_EPOCH + timedelta(minutes=minutes)


def make_event_files(
    *files: tuple[str, Mapping | str | None], minutes_apart: float = 1
) -> list[tuple]:
    """Build ``event_files`` rows in arrival order from (entity or full file name, body) pairs."""
    return [
        (
            10 * index,
            name if "." in name else f"{name}_20250329_key{index}.json",
            at_minute(index * minutes_apart),
            (None, "checkout")[index % 2],
            json.dumps(body) if isinstance(body, Mapping) else body,
        )
        for index, (name, body) in enumerate(files, start=1)
    ]


def make_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table with the named table's declared schema. Decimal values may be passed as strings."""
    columns = {}
    for index, column_ddl in enumerate(SCHEMAS[table_name].split(", ")):
        column_name, data_type = column_ddl.split()
        values = [row[index] for row in rows]
        if data_type.startswith("decimal"):
            values = [None if value is None else Decimal(value) for value in values]
        columns[column_name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write each table as Parquet in reverse row order and return the directory. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in STORED_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])[::-1]),
            folder / f"{name}.parquet",
        )
    return str(folder)


class IncrementalLakehouse:
    """A copy of a data directory whose event files land in batches, in arrival order by default."""

    def __init__(self, source_dir: str, folder: Path, is_sorted: bool = True):
        self.data_dir = str(folder)
        self._landing = folder / "event_files.parquet"
        self._landing.mkdir(parents=True)
        event_files = pq.read_table(f"{source_dir}/event_files.parquet")
        self._waiting = event_files.sort_by("arrival_id") if is_sorted else event_files
        self._instalments = 0
        for name in set(STORED_TABLES) - {"event_files"}:
            pq.write_table(
                pq.read_table(f"{source_dir}/{name}.parquet"),
                folder / f"{name}.parquet",
            )

    def land(self, count: int | None = None) -> None:
        """Write the next ``count`` event files (all remaining by default) as one Parquet file."""
        self._instalments += 1
        staging_path = self._landing / "_draft"
        pq.write_table(self._waiting.slice(0, count), staging_path)
        os.utime(staging_path, (TEST_EPOCH.timestamp() + self._instalments,) * 2)
        staging_path.rename(self._landing / f"part-{self._instalments}.parquet")
        self._waiting = self._waiting.slice(
            len(self._waiting) if count is None else count
        )


def query(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Query ``data_dir`` with DuckDB and return column names and rows. ``sql`` may reference library definitions."""
    with duckdb.connect() as conn:
        for name in STORED_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = conn.sql(expand_definitions(sql))
        return result.columns, result.fetchall()


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset, rounding floats so that summation order does not affect comparisons."""

    def normalise(value):
        if isinstance(value, float):
            return round(value, 9)
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        tuple(map(normalise, row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:5]}\nmissing: {list(expected_rows - actual_rows)[:5]}"


def assert_matches_definition(actual_df: DataFrame, name: str, data_dir: str) -> None:
    columns, expected = query(data_dir, f"FROM {{{{ {name} }}}}")
    assert [
        column
        for column in actual_df.columns
        if column in columns or column not in NONDETERMINISTIC_COLUMNS
    ] == columns
    assert_same_rows(actual_df.select(*columns), expected)


def start_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[pytest.Item, Future]]:
    """Submit ``check`` to a thread pool with the parameters of each selected test that uses the calling fixture.

    Jobs on small inputs are dominated by Spark scheduling overhead, so running them concurrently is much faster.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {test: pool.submit(check, **test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)
