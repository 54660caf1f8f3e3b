"""Approximate frequent-value (heavy hitter) detection with top-k sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

# Tracking this many values overestimates a count by at most 0.022 percent of the total.
MAX_TRACKED_VALUES = 10_000

# Given that error bound, fewer than _MAX_FREQUENT_VALUES values can have an estimated share of MIN_SHARE or more.
MIN_SHARE = 0.0005
_MAX_FREQUENT_VALUES = 4000

_SKETCHES_PER_MERGE = 256


def estimate_frequent_values(
    df: DataFrame, group_columns: Sequence[str], column: str, min_share: float
) -> DataFrame:
    """Return, per group, each ``value`` whose ``estimate`` is at least ``min_share`` of the non-null ``total``.

    This takes one pass and shuffles only sketches, which are merged in two stages so that no task receives them all.
    """
    if min_share < MIN_SHARE:
        raise ValueError(f"shares below {MIN_SHARE} are lost in the sketch's error")
    partial_sketches = df.groupBy(
        *group_columns, expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE}")
    ).agg(
        expr(f"approx_top_k_accumulate({column}, {MAX_TRACKED_VALUES}) AS sketch"),
        count(column).alias("seen"),
    )
    top_k = partial_sketches.groupBy(*group_columns).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_VALUES}), {_MAX_FREQUENT_VALUES}) AS top"
        ),
        F.sum("seen").alias("total"),
    )
    estimates = top_k.selectExpr(
        *group_columns, "inline(top) AS (value, estimate)", "total"
    )
    return estimates.filter(f"value IS NOT NULL AND estimate >= {min_share} * total")
