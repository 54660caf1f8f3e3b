"""Connected components from an edge list, or from pairwise matches within potentially very large groups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from moraine.llm.columns import release_memory
from moraine.llm.sampling import draw
from moraine.operators.joins import SALTS_PER_TASK, lookup_join, salted_join
from moraine.operators.sizing import get_shuffle_partitions
from moraine.sources.folders import stage

# Takes a tile's payloads and returns a function that compares rows: ``find_matches(row, candidates) -> matches``.
Matcher = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

# Fraction of a multi-block group's members replicated to a second block, to connect the blocks of a dense group.
BRIDGE_SHARE = 0.1

# Edges are far fewer and smaller than documents, so the partition count follows the edge count, not the cluster size.
LINKS_PER_TASK = 250_000


def connected_components(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Map each ``node`` to the smallest node reachable from it, as ``component``. These root nodes have no row.

    Each edge pairs a ``node`` with a smaller ``component``. Every iteration reattaches a node's other parents to its
    smallest parent, then halves all paths by pointer jumping. The number of iterations is therefore logarithmic in
    the longest path, and the edge count never increases.
    """
    edges = stage(edges.distinct(), scratch_dir)
    num_partitions = ceil(edges.count() / LINKS_PER_TASK)
    converged = num_partitions == 0
    while not converged:
        min_parents = stage(
            edges.groupBy("node")
            .agg(F.min("component").alias("least"))
            .coalesce(num_partitions),
            scratch_dir,
        )
        rewired = lookup_join(
            edges, min_parents, ["node"], "inner", salt_by="component"
        ).selectExpr(
            "IF(component = least, node, component) AS child",
            "least AS node",
            "component != least AS moved",
        )
        parents = edges.selectExpr("component AS node")
        compressed = lookup_join(
            rewired, min_parents, ["node"], "left", salt_by="child", keyed_like=parents
        ).selectExpr(
            "child AS node",
            "coalesce(least, node) AS component",
            "moved OR least IS NOT NULL AS moved",
        )
        deduplicated = compressed.groupBy("node", "component").agg(
            bool_or("moved").alias("moved")
        )
        next_edges = stage(deduplicated.coalesce(num_partitions), scratch_dir)
        edges = next_edges.drop("moved")
        converged = next_edges.filter("moved").isEmpty()
    return edges


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node itself for roots and isolated nodes."""
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def components_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    block_weight: int,
    scratch_dir: str,
) -> DataFrame:
    """Compute :func:`connected_components` over the edges that ``matcher`` finds between nodes in the same group.

    ``members`` has ``group``, ``node`` and ``weight``, and ``payloads`` has ``node`` and ``payload``. A task processes
    one *tile* at a time: one or two blocks of a group, each weighing about ``block_weight``. It skips pairs that are
    already connected and emits at most one edge per node, so candidate pairs are never materialised as rows.

    The first pass compares nodes within each block. This resolves single-block groups, and multi-block groups whose
    members all match, at a cost linear in group size. The second pass makes the remaining groups exact by comparing
    every node outside a group's heaviest component against every block of that group.
    """
    totals = members.groupBy("group").agg(
        count("*").alias("size"), F.sum("weight").alias("weight")
    )
    non_singletons = totals.filter("size > 1").select(
        "group", "size", _block_count(col("weight"), block_weight).alias("blocks")
    )
    groups = stage(non_singletons, scratch_dir)
    hot_keys = _find_hot_groups(groups)

    def join_on_group(df: DataFrame, per_group: DataFrame) -> DataFrame:
        return salted_join(
            df, per_group, ["group"], "inner", hot=hot_keys, salt_by="node"
        )

    components = connected_components(
        _link_tiles(
            _assign_diagonal_tiles(join_on_group(members, groups)), payloads, matcher
        ),
        scratch_dir,
    )
    multi_block_groups = groups.filter("blocks > 1").select("group")
    if multi_block_groups.isEmpty():
        return components
    labelled = stage(
        with_component(join_on_group(members, multi_block_groups), components),
        scratch_dir,
    )
    tiles = _assign_block_pairs(
        join_on_group(labelled, _find_unresolved_groups(labelled, block_weight))
    )
    return connected_components(
        components.unionByName(_link_tiles(tiles, payloads, matcher)), scratch_dir
    )


def _block_count(weight: Column, block_weight: int) -> Column:
    return F.ceil(weight / block_weight)


def _find_hot_groups(groups: DataFrame) -> dict[int, int]:
    """Map the hash of each skewed group to its salt count. The result has fewer entries than there are buckets."""
    num_buckets = SALTS_PER_TASK * get_shuffle_partitions(groups.sparkSession)
    bucket_size = (groups.agg(F.sum("size")).first()[0] or 0) / num_buckets
    skewed = groups.filter((col("size") > bucket_size) & (col("blocks") > 1)).select(
        xxhash64("group"), "size"
    )
    return {key: ceil(size / bucket_size) for key, size in skewed.collect()}


def _assign_diagonal_tiles(members: DataFrame) -> DataFrame:
    primary, secondary = (
        floor(draw("group", "node", seed=seed) * col("blocks")) for seed in (1, 2)
    )
    block_ids = array_distinct(
        array(
            primary,
            when(draw("group", "node") < BRIDGE_SHARE, secondary).otherwise(primary),
        )
    )
    return members.withColumn("block", explode(block_ids)).selectExpr(
        "group", "block AS low", "block AS high", "block", "node", "node AS component"
    )


def _find_unresolved_groups(members: DataFrame, block_weight: int) -> DataFrame:
    """Return multi-component groups, with the heaviest component as ``leader`` and block counts outside and inside it."""
    weights = members.groupBy("group", "component").agg(F.sum("weight").alias("weight"))
    summary = weights.groupBy("group").agg(
        F.max(struct("weight", "component"))["component"].alias("leader"),
        _block_count(F.sum("weight") - F.max("weight"), block_weight).alias("outside"),
        _block_count(F.max("weight"), block_weight).alias("inside"),
    )
    return summary.filter("outside > 0")


def _assign_block_pairs(members: DataFrame) -> DataFrame:
    """Assign members to a tile for each block pair, skipping pairs where both blocks are in the leader component."""
    in_leader = col("component") == col("leader")
    outside = col("outside")
    inside = col("inside")
    block = when(in_leader, outside + floor(draw("node") * inside)).otherwise(
        floor(draw("node") * outside)
    )
    partners = sequence(
        lit(0), when(in_leader, outside).otherwise(outside + inside) - 1
    )
    return members.select(
        "*", block.alias("block"), explode(partners).alias("partner")
    ).selectExpr(
        "group",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "block",
        "node",
        "component",
    )


def _link_tiles(
    assignments: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _rebatch_by_tile(batches):
            original = batch["component"].to_numpy()
            payload = batch["payload"]
            updated = original.copy()
            is_query = np.asarray(batch["asks"])
            is_candidate = np.asarray(batch["answers"])
            for tile in map(slice, offsets, offsets[1:]):
                _merge_linked(
                    updated[tile],
                    is_query[tile],
                    is_candidate[tile],
                    matcher(payload[tile]),
                )
            release_memory()
            changed = updated != original
            yield pa.record_batch(
                {"node": original[changed], "component": updated[changed]}
            )

    return (
        assignments.join(payloads, "node")
        .repartition("group", "low", "high")
        .sortWithinPartitions("group", "low", "high", "block", "node")
        .selectExpr(
            "group",
            "low",
            "high",
            "block = low AS asks",
            "block = high AS answers",
            "component",
            "payload",
        )
        .mapInArrow(find_edges, "node long, component long")
    )


def _merge_linked(
    components: np.ndarray,
    is_query: np.ndarray,
    is_candidate: np.ndarray,
    find_matches: Callable,
) -> None:
    """Compare each query row with later candidate rows in other components, and merge matching components in place."""
    for row in np.flatnonzero(is_query[:-1]).tolist():
        later = slice(row + 1, None)
        candidates = (
            row
            + 1
            + np.flatnonzero(
                is_candidate[later] & (components[later] != components[row])
            )
        )
        if len(candidates) and len(matches := find_matches(row, candidates)):
            merged = np.append(components[matches], components[row])
            components[np.isin(components, merged, kind="sort")] = merged.min()


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch sorted rows so that no tile spans two batches, yielding each batch with its tile offsets."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        keys = np.column_stack(
            [rows[name].to_numpy() for name in ("group", "low", "high")]
        )
        starts = [
            0,
            *(1 + np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1))).tolist(),
        ]
        yield rows[: starts[-1]], starts
        pending = [rows[starts[-1] :]]
    for rows in pending:
        yield rows, [0, len(rows)]
