"""Deterministic hash-based sampling, so that retried tasks produce the same results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def draw(*columns: Column | str, seed: int = 0) -> Column:
    """Hash the columns to a number in [0, 1), uniformly distributed across their distinct values."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Return a uniform sample of about ``max_rows`` rows (never more), or all rows if the input is within the limit."""
    fraction = max_rows / max(df.count(), 1)
    return df.filter(draw(*keys) < fraction).orderBy(draw(*keys)).limit(max_rows)
