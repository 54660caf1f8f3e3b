"""Order-dependent operations on groups that are too large for one task.

A window partitioned only by entity would sort a quarter of all events in one task. These operators split the sort
order into ranges of similar size, process each range independently, and exchange one summary row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from moraine.operators.sizing import is_broadcastable, get_shuffle_partitions
from moraine.sources.folders import checkpoint

# Using several blocks per task smooths out uneven hash partitioning.
BLOCKS_PER_TASK = 4

# Number of ids sampled per block to estimate boundaries, enough to keep block sizes within about 10%.
PROBES_PER_BLOCK = 200


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str = "arrival_id"
) -> DataFrame:
    """Deduplicate by key, keeping the lowest ``order_by``. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = ", ".join(name for name in df.columns if name not in keys)
    return (
        df.groupBy(*keys)
        .agg(expr(f"min_by(struct({value_cols}), {order_by}) AS kept"))
        .selectExpr(*keys, "kept.*")
    )


def arrival_block(files: DataFrame) -> Column:
    """Return a block index that buckets ``arrival_id`` into consecutive ranges with roughly equal file counts.

    The boundaries are quantiles, so gaps and bursts in the ids do not cause skew. They are embedded as literals,
    so block assignment is deterministic across task retries. Final results do not depend on the boundaries.
    """
    ids = files.selectExpr("CAST(arrival_id AS double) AS id")
    boundaries = _quantile_boundaries(
        ids, BLOCKS_PER_TASK * get_shuffle_partitions(files.sparkSession)
    )
    strides = [2**power for power in reversed(range(len(boundaries).bit_length()))]

    # Binary search for the number of boundaries at or below the id.
    boundary_expr = f"get(array({', '.join(f'{boundary!r}D' for boundary in boundaries)}), passed + stride - 1)"
    step_expr = (
        f"IF(CAST(arrival_id AS double) >= {boundary_expr}, passed + stride, passed)"
    )
    return expr(
        f"aggregate(array({', '.join(map(str, strides))}), 0, (passed, stride) -> {step_expr})"
    )


def find_value_changes(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the rows whose non-null ``value_col`` differs from the previous row of their group in arrival order.

    Requires a ``block`` column from :func:`arrival_block`. Adds ``previous``: the prior row's ``arrival_id`` and value.
    """
    id_and_value = struct("arrival_id", value_col)
    block_window = Window.partitionBy(*group_cols, "block").orderBy("arrival_id")
    candidates = (
        df.withColumns(
            {
                "previous": lag(id_and_value).over(block_window),
                "next_id": lead("arrival_id").over(block_window),
            }
        )
        .selectExpr("*", "previous IS NULL OR next_id IS NULL AS is_at_cut")
        .filter(f"is_at_cut OR previous.{value_col} != {value_col}")
    )
    # Only each block's first and last rows share a window partition per group; the rest stay partitioned by block.
    boundary_window = Window.partitionBy(
        *group_cols, expr("IF(is_at_cut, NULL, block)")
    ).orderBy("arrival_id")
    with_previous = candidates.withColumn(
        "previous", coalesce("previous", lag(id_and_value).over(boundary_window))
    )
    return with_previous.filter(f"previous.{value_col} != {value_col}").drop(
        "next_id", "is_at_cut"
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a ``row_number()`` within non-null groups of any size, or across all rows if ``group_cols`` is empty."""
    sorted_df = df.orderBy(*group_cols, *order_by)
    indexed_df = checkpoint(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offsets = (
        indexed_df.groupBy(*group_cols, "_range")
        .agg(count("*").alias("size"), F.max("_place").alias("last_place"))
        .select(
            *group_cols,
            "_range",
            (cumulative_count - col("last_place")).alias("_shift"),
        )
    )
    # Each group has one offset per partition it spans, so the offsets table stays small for a few large groups.
    return indexed_df.join(offsets, [*group_cols, "_range"]).selectExpr(
        *df.columns, f"_place + _shift AS {output_col}"
    )


def _quantile_boundaries(ids: DataFrame, num_blocks: int) -> list[float]:
    """Return ascending boundaries that split the ids into blocks of roughly equal size.

    All quantile sketches are merged in a single task, so large inputs are first sampled down to a fixed target size.
    """
    if not is_broadcastable(ids):
        sample_size = PROBES_PER_BLOCK * num_blocks
        ids = ids.sample(sample_size / max(ids.count(), sample_size), seed=0)
    probabilities = ", ".join(
        f"{block / num_blocks}D" for block in range(1, num_blocks)
    )
    quantiles = ids.selectExpr(
        f"percentile_approx(id, array({probabilities}), {10 * num_blocks})"
    ).first()[0]
    return sorted(set(quantiles or [0.0]))
