"""Curriculum data mixing, with source weights that change during training. Uses only built-in Spark functions.

A *schedule* defines the ``weights`` of each ``source`` at evenly spaced points of training, linearly interpolated.
The area under that curve determines the source's share of the budget. The cumulative area is its demand so far, so
inverting it gives each document's ``position`` in training, from 0 to 1. Word counts are used as token counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from moraine.llm.columns import sanitize_text, unique_column_name, word_count
from moraine.llm.sampling import draw
from moraine.operators.ordering import BLOCKS_PER_TASK
from moraine.operators.sizing import get_shuffle_partitions
from moraine.sources.folders import checkpoint


def build_ramp_schedule(source_weights: DataFrame) -> DataFrame:
    """Build a linear schedule that starts as close to uniform as possible; each ``source`` averages its ``weight``."""
    start = least(avg("weight").over(Window.partitionBy()), 2 * col("weight"))
    return source_weights.select(
        "source", array(start, 2 * col("weight") - start).alias("weights")
    )


def plan_curriculum(
    documents: DataFrame,
    schedule: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and its training ``positions``.

    The budget is ``budget_share`` of the total word count. Each source is capped at ``max_epochs`` times its size,
    and the excess is redistributed to the others by weight. A source is read in a deterministic random order,
    repeating if needed, up to the document boundary nearest its target, so the error is at most half a document.

    Null is treated as a regular source. Sources missing from the schedule get no budget, null and negative weights
    count as 0, and if a source has several schedules the lexicographically greatest is used. Texts without words are
    never scheduled. Duplicate rows count as separate documents. The result is independent of input partitioning.
    """
    bucket_col, quota_col, offset_col = (
        unique_column_name(documents, stem)
        for stem in ("slot", "quota", "words_before")
    )
    sort_key = draw("doc_id", "text", seed=seed)
    # Bucket each source by sort key range, so its cumulative sum only needs one total per bucket in a single partition.
    num_buckets = BLOCKS_PER_TASK * get_shuffle_partitions(documents.sparkSession)
    bucketed = documents.withColumns(
        {
            bucket_col: struct("source", floor(sort_key * num_buckets).alias("range")),
            "size": word_count(sanitize_text("text")),
        }
    )
    bucket_totals = checkpoint(
        bucketed.groupBy(col(bucket_col).alias("slot")).agg(F.sum("size").alias("size"))
    )
    quotas = _compute_quotas(bucket_totals, schedule, budget_share, max_epochs).toDF(
        bucket_col, quota_col
    )

    bucket_window = (
        Window.partitionBy(bucket_col)
        .orderBy(sort_key, "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = bucketed.withColumn(
        offset_col, F.sum("size").over(bucket_window) - col("size")
    ).join(quotas, bucket_col)
    size, quota = col("size"), col(quota_col)
    midpoint = quota["range_start"] + col(offset_col) + size / 2
    epoch_offsets = transform(
        sequence(lit(0), lit(max_epochs)),
        lambda epoch: epoch * quota["source_size"] + midpoint,
    )
    scheduled = F.filter(
        epoch_offsets, lambda offset: (size > 0) & (offset < quota["target"])
    )
    positions = transform(
        scheduled,
        lambda offset: _inverse_cdf(
            offset / quota["target"], quota["weights"], quota["areas"]
        ),
    )
    output_columns = {
        "source_size": quota["source_size"],
        "target": quota["target"],
        "positions": positions,
    }
    return with_offsets.withColumns(output_columns).drop(
        bucket_col, quota_col, offset_col
    )


def expand_to_training_order(planned: DataFrame) -> DataFrame:
    """Explode the plan to one row per scheduled ``position``, globally sorted by position and document id."""
    exploded = planned.withColumn("position", explode("positions")).drop("positions")
    return exploded.orderBy("position", "doc_id")


def _compute_quotas(
    bucket_totals: DataFrame, schedule: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Return each bucket's starting word offset, along with its source's size, target and weight curve."""
    # Wrap the source in a struct to make the join key null-safe.
    buckets = bucket_totals.withColumn("owner", struct("slot.source"))
    sources = (
        buckets.groupBy("owner")
        .agg(F.sum("size").alias("source_size"))
        .join(_build_weight_curves(schedule), "owner", "left")
    )
    range_start = F.sum("size").over(
        Window.partitionBy("owner").orderBy("slot.range")
    ) - col("size")
    return (
        buckets.withColumn("range_start", range_start)
        .join(
            _with_targets(sources.fillna(0.0, "weight"), budget_share, max_epochs),
            "owner",
        )
        .select(
            "slot", struct("range_start", "source_size", "target", "weights", "areas")
        )
    )


def _build_weight_curves(schedule: DataFrame) -> DataFrame:
    """Return each source's ``weights``, the cumulative ``areas`` under them, and its mean ``weight``."""
    clamped = transform(
        F.max("weights"), lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    curves = (
        schedule.filter("size(weights) > 0")
        .groupBy(struct("source").alias("owner"))
        .agg(clamped.alias("weights"))
    )
    trapezoid_sum = "aggregate(slice(weights, 1, point + 1), 0D, (a, b) -> a + b) - (weights[0] + weight) / 2"
    return (
        curves.selectExpr(
            "owner", "IF(size(weights) = 1, weights || weights, weights) AS weights"
        )
        .selectExpr(
            "*", f"transform(weights, (weight, point) -> {trapezoid_sum}) AS areas"
        )
        .selectExpr("*", "element_at(areas, -1) / (size(areas) - 1) AS weight")
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, subject to each source's cap, using non-iterative water-filling.

    Sources reach their caps in order of cap / weight. For each source, assume that all earlier sources are capped and
    the rest share the remaining budget. The true level, in words per unit of weight, is the maximum of these candidates.
    """
    weight = col("weight")
    global_window = Window.partitionBy()
    cap = when(weight > 0, max_epochs * col("source_size")).otherwise(0)
    running_window = Window.orderBy(try_divide(cap, weight), "owner")
    allocated = F.sum(cap).over(running_window) - cap
    remaining = budget_share * F.sum("source_size").over(global_window) - allocated
    level = try_divide(
        remaining,
        F.sum(weight).over(global_window) - F.sum(weight).over(running_window) + weight,
    )
    target = least(cap, weight * F.max("level").over(global_window))
    return sources.withColumn("level", when(weight > 0, level)).withColumn(
        "target", target.cast("double")
    )


def _inverse_cdf(fraction: Column, weights: Column, areas: Column) -> Column:
    """Return the training position at which the area under the weight curve reaches ``fraction`` of the total."""
    target_area = fraction * element_at(areas, -1)
    num_segments = F.size(areas) - 1
    segment = (
        least(F.size(F.filter(areas, lambda area: area < target_area)), num_segments)
        - 1
    )
    remainder = target_area - areas[segment]
    start = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    # Solve start * x + slope * x^2 / 2 = remainder, using the form of the root that is also valid when the slope is 0.
    offset = try_divide(
        2 * remainder,
        start + sqrt(greatest(start * start + 2 * slope * remainder, lit(0.0))),
    )
    return (segment + least(offset, lit(1.0))) / num_segments
