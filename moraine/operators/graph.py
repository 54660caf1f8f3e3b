"""Reachability in a directed graph of ``(source, target)`` edges, computed with iterative joins.

Depth is unbounded and cycles are allowed. State is checkpointed to shared storage every few hops to truncate
query plans and tolerate executor loss. When the graph is too large to broadcast, each hop shuffles only the
edges it may traverse, so a deep search does not repeatedly shuffle the whole graph.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by, min_by

from moraine.operators.joins import (
    grid_join,
    find_hot_keys,
    bloom_prefilter,
    lookup_join,
    union_all,
    exclude_existing_keys,
)
from moraine.operators.sizing import is_broadcastable
from moraine.sources.folders import checkpoint, scratch_folder, stage

HOPS_PER_CHECKPOINT = 4

# Only nodes with incoming and outgoing walks of this length are checked for cycles. Any length gives the same result.
_PROBING_HOPS = 8


def shortest_distances(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from ``start_nodes`` (distance 0) to every reachable ``node``.

    Extra columns of ``start_nodes``, such as an origin, identify independent searches that run together.
    """
    state = _propagate(
        edges,
        start_nodes.selectExpr("*", "0 AS value"),
        "value + 1",
        first_is_least=True,
    )
    return state.selectExpr(*start_nodes.columns, "value AS hops")


def nearest_seeds(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the nearest ``seed`` and its distance in ``hops`` for every reachable ``node``, including the seeds.

    Ties go to the smallest seed. The state holds one row per node regardless of the number of seeds.
    """
    initial_state = seeds.selectExpr("node", "struct(0 AS hops, node AS seed) AS value")
    return _propagate(
        edges, initial_state, "struct(value.hops + 1 AS hops, value.seed)"
    ).select("node", "value.*")


def chain_lengths(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the ``length``, in nodes, of the longest path to each ``node``, or null if reachable from a cycle."""
    active_counts = [0]

    def has_stabilized(state: DataFrame, _hops: int) -> bool:
        # The set of nodes with growing paths shrinks until it is empty or holds only nodes reachable from a cycle.
        active_counts.append(state.filter("is_fresh").count())
        return active_counts[-1] in active_counts[:-1]

    state = _propagate(
        edges, nodes.selectExpr("node", "-1 AS value"), "value - 1", has_stabilized
    )
    return state.selectExpr("node", "IF(is_fresh, NULL, -value) AS length")


def find_cycle_edges(edges: DataFrame) -> DataFrame:
    """Return the edges within strongly connected components, with each component's minimum node as ``group_id``.

    Each node is labelled with its minimum upstream and downstream node. If the two labels match, they identify
    its component. Edges whose endpoints differ in either label are dropped, and unresolved edges go to the next
    iteration. Unlike all-pairs reachability, this needs only two rows per node even for very large components.
    """
    edges = stage(induced_subgraph(edges, _find_cycle_candidates(edges)))
    is_resolved = expr("source_upstream = source_downstream")
    component_edges = []
    while not component_edges or not edges.isEmpty():
        labelled_edges = induced_subgraph(edges, _min_reachable_nodes(edges))
        same_label_edges = stage(
            labelled_edges.filter(
                "source_upstream = target_upstream AND source_downstream = target_downstream"
            )
        )
        component_edges.append(
            same_label_edges.filter(is_resolved).selectExpr(
                "source", "target", "source_upstream AS group_id"
            )
        )
        edges = same_label_edges.filter(~is_resolved).select("source", "target")
    return union_all(component_edges)


def induced_subgraph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges between ``nodes``, adding extra node columns as ``source_<name>`` and ``target_<name>``."""
    subgraph = edges
    for endpoint, other_endpoint in (("target", "source"), ("source", "target")):
        endpoint_nodes = nodes.toDF(
            *(
                endpoint if name == "node" else f"{endpoint}_{name}"
                for name in nodes.columns
            )
        )
        subgraph = lookup_join(
            subgraph,
            endpoint_nodes,
            [endpoint],
            "inner",
            salt_by=other_endpoint,
            keyed_like=edges,
        )
    return subgraph


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("target AS source", "source AS target")


def _distinct_nodes(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(source, target)) AS node").distinct()


def _with_reversed_graph(edges: DataFrame) -> DataFrame:
    """Return the disjoint union of the graph and its reverse, so one propagation covers both directions."""
    return union_all(
        df.selectExpr(
            *(
                f"struct({endpoint} AS name, {is_forward} AS is_forward) AS {endpoint}"
                for endpoint in df.columns
            )
        )
        for df, is_forward in ((edges, True), (reverse_edges(edges), False))
    )


def _find_cycle_candidates(edges: DataFrame) -> DataFrame:
    """Return the nodes with long incoming and outgoing walks: every node on a cycle, plus a few false positives."""
    graph = _with_reversed_graph(edges)
    initial_state = _distinct_nodes(graph).selectExpr("node", "0 AS value")
    walk_endpoints = _propagate(
        graph, initial_state, "value - 1", lambda _, hops: hops >= _PROBING_HOPS
    ).filter("is_fresh")
    return (
        walk_endpoints.groupBy("node.name")
        .count()
        .filter("count = 2")
        .selectExpr("name AS node")
    )


def _min_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Return the minimum ``upstream`` and ``downstream`` node of each ``node``, including the node itself."""
    graph = _with_reversed_graph(edges)
    state = _propagate(
        graph, _distinct_nodes(graph).selectExpr("node", "node.name AS value"), "value"
    )
    return state.groupBy(col("node.name").alias("node")).agg(
        max_by("value", "node.is_forward").alias("upstream"),
        min_by("value", "node.is_forward").alias("downstream"),
    )


def _has_converged(state: DataFrame, _hops: int) -> bool:
    return state.filter("is_fresh").isEmpty()


def _propagate(
    edges: DataFrame,
    initial_state: DataFrame,
    message_expr: str,
    should_stop: Callable[[DataFrame, int], bool] = _has_converged,
    first_is_least: bool = False,
) -> DataFrame:
    """Propagate values along edges, keeping the minimum ``value`` per ``node`` and extra ``initial_state`` columns.

    ``message_expr`` is the SQL expression for the value sent along an edge. ``is_fresh`` marks the state rows
    improved by the last hop; only these send messages. ``should_stop`` receives each checkpoint and the hop count.

    Set ``first_is_least`` if the first value to reach a node is always its minimum, as with hop counts. Each
    checkpoint then holds only newly discovered rows, so rows are written once and dead ends are not carried forward.
    """
    search_keys = [
        name for name in initial_state.columns if name not in ("node", "value")
    ]
    aggregates = (
        expr("min(value) AS value"),
        expr("NOT min(value) <=> min(IF(is_edge, NULL, value)) AS is_fresh"),
    )
    message_cols = (
        *search_keys,
        "target AS node",
        f"IF(is_edge, {message_expr}, value) AS value",
        "is_edge",
    )

    with scratch_folder(edges.sparkSession) as scratch_dir:
        edges = stage(edges.select("source", "target"), scratch_dir)
        out_edges = edges.selectExpr("source AS node", "target", "true AS is_edge")
        # In a small graph, self-loops carry each node's value into the next hop. Each hop then reads its input
        # only once, and all hops between checkpoints form a single query plan.
        self_loops = _distinct_nodes(edges).selectExpr(
            "node", "node AS target", "false AS is_edge"
        )
        edges_with_loops = (
            stage(self_loops.union(out_edges), scratch_dir)
            if is_broadcastable(edges)
            else None
        )
        needs_shuffle = edges_with_loops is None or not is_broadcastable(
            edges_with_loops
        )
        hot_sources = find_hot_keys(out_edges, ["node"]) if needs_shuffle else {}
        # Multiple searches skew the frontier toward high in-degree nodes and nodes that were hot at the last checkpoint.
        hot_frontier_nodes = hot_targets = (
            find_hot_keys(out_edges, ["target"])
            if needs_shuffle and search_keys
            else {}
        )
        state = frontier = initial_state.selectExpr("*", "true AS is_fresh")
        for hops in count(1):
            is_frontier_saved = first_is_least and hops % HOPS_PER_CHECKPOINT == 1
            if needs_shuffle:
                frontier = stage(frontier, scratch_dir)
                active_nodes = frontier.filter("is_fresh")
                candidate_edges = bloom_prefilter(out_edges, active_nodes, ["node"])
                traversed_edges = grid_join(
                    candidate_edges,
                    active_nodes,
                    ["node"],
                    hot=(hot_sources, hot_frontier_nodes),
                    salt_by=("target", ", ".join(search_keys)),
                )
                transitions = traversed_edges.unionByName(
                    frontier.selectExpr("*", "node AS target", "false AS is_edge")
                )
            else:
                transitions = edges_with_loops.join(frontier, "node")
            messages = transitions.filter(
                "is_edge" if is_frontier_saved else "is_fresh OR NOT is_edge"
            ).selectExpr(*message_cols)
            frontier = messages.groupBy(*search_keys, "node").agg(*aggregates)
            if hops % HOPS_PER_CHECKPOINT:
                continue
            if first_is_least and hops > HOPS_PER_CHECKPOINT:
                latest_checkpoint = checkpoint(
                    _null_safe_anti_join(
                        stage(frontier, scratch_dir), state, [*search_keys, "node"]
                    )
                )
                state = state.unionByName(latest_checkpoint)
            else:
                previous_state = state.selectExpr(
                    *search_keys, "node", "value", "false"
                )
                state = latest_checkpoint = checkpoint(
                    messages.union(previous_state)
                    .groupBy(*search_keys, "node")
                    .agg(*aggregates)
                )
            if should_stop(latest_checkpoint, hops):
                return state
            frontier = latest_checkpoint.filter("is_fresh")
            if needs_shuffle and search_keys:
                hot_frontier_nodes = hot_targets | find_hot_keys(frontier, ["node"])


def _null_safe_anti_join(
    df: DataFrame, existing: DataFrame, keys: list[str]
) -> DataFrame:
    """Anti-join on nullable keys, shuffling only the ``existing`` rows that may match."""
    composite_key = f"struct({', '.join(keys)}) AS identity"
    return exclude_existing_keys(
        df.selectExpr("*", composite_key),
        existing.selectExpr(composite_key),
        ["identity"],
    ).drop("identity")
