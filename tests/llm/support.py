"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows

# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CLASHING_NAMES = (
    "Score",
    "kept",
    "size",
    "computed",
    "slot",
    "found",
    "node",
    "group",
    "spans",
    "place",
    "a.b c",
)


def generate_prose(word_count: int, seed: int = 0) -> str:
    """Generate sentences of random words. Texts from different seeds have no word sequences in common."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abdeghiklmnoprstu", k=rng.randint(2, 7)))
        for _ in range(word_count)
    ]
    return " ".join(
        word + "." * (i % 10 == 0 or i == word_count)
        for i, word in enumerate(words, start=1)
    )


def edge_case_texts() -> list[str | None]:
    """Return null, empty, whitespace-only, non-ASCII, duplicate and very long texts."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "É é 😀 \x00x\x1c\x85",
        "same",
        "same",
        generate_prose(40_000, seed=99),
    ]


def make_document_table(texts: Sequence[str | None], **columns: Sequence) -> pa.Table:
    """Build a ``documents`` Arrow table with ids starting at 0. Unspecified columns are null."""
    column_types = {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
    values = {"doc_id": range(len(texts)), "text": texts, **columns}
    return pa.table(
        {
            name: pa.array(values.get(name, [None] * len(texts)), dtype)
            for name, dtype in column_types.items()
        }
    )


def documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Build a DataFrame from :func:`make_document_table`, with an extra column for each of :data:`CLASHING_NAMES`."""
    extra_columns = {name: lit("extra") for name in CLASHING_NAMES}
    return spark.createDataFrame(make_document_table(texts, **columns)).withColumns(
        extra_columns
    )


def labels(
    spark: SparkSession, pairs: Sequence[tuple[int | None, int | None]]
) -> DataFrame:
    return spark.createDataFrame(pairs, "doc_id long, label int")


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def write_corpus(folder: Path, **tables: pa.Table) -> str:
    folder.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(sql)
        assert result.columns[: len(expected.columns)] == expected.columns
        assert_same_rows(result.select(*expected.columns), expected.fetchall())
