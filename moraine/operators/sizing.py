"""Helpers for sizing work to the input and the cluster. Nothing here triggers a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Input with less than this per core has too few row groups to keep all cores busy.
SPREAD_BELOW_BYTES_PER_CORE = 6 * 2**20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_in_bytes(df) <= threshold


def repartition_if_small(
    df: DataFrame, unique_column: str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across all cores ahead of work that costs far more than reading it.

    Large input is returned unchanged. So is a stream, which has no size estimate, unless ``sized_like`` provides one.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    reference_df = df if sized_like is None else sized_like
    if (
        reference_df.isStreaming
        or estimate_size_in_bytes(reference_df) > cores * SPREAD_BELOW_BYTES_PER_CORE
    ):
        return df
    return df.repartition(cores, unique_column)
