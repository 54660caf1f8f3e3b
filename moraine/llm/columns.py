"""Helpers for adding computed columns to document DataFrames with arbitrary extra columns."""

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    regexp_count,
)
from pyspark.sql.pandas.types import from_arrow_type

# Maximum bytes of text per Python call, regardless of Spark's batch size. A longer text gets its own slice.
SLICE_BYTES = 2**21

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD)).cast("long")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with existing columns, ignoring their case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of an expensive struct expression as a top-level column.

    The struct goes through a generator (``explode``) so that a downstream filter on a field does not recompute it.
    """
    temp_col = unique_column_name(df, "computed")
    struct_df = df.withColumn(temp_col, explode(array(struct)))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: pa.DataType, text: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives an array of non-null strings and must return one result for each."""

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[batch_slice]).cast(result_type)
            for batch_slice in slice_by_bytes(texts)
        ]
        release_memory()
        return pa.chunked_array(results, result_type).combine_chunks()

    return arrow_udf(process_batch, from_arrow_type(result_type))(sanitize_text(text))


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused and would otherwise retain it in later stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices covering at most ``max_bytes`` of text each. A longer text gets its own slice."""
    offsets = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)]
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1,
        )
        yield slice(start, end)
        start = end
