"""Test the graph operators against a brute-force reference implementation."""

from __future__ import annotations

import random
from functools import cache
from itertools import product

import pytest

from moraine.operators.graph import (
    chain_lengths,
    find_cycle_edges,
    shortest_distances,
    nearest_seeds,
)
from moraine.session import overridden
from tests.support import assert_same_rows


def _build_edges() -> set[tuple[str, str]]:
    rng = random.Random(4)
    random_edges = {
        (f"t{rng.randrange(25)}", f"t{rng.randrange(25)}") for _ in range(34)
    }
    chain_edges = {(f"c{i}", f"c{i + 1}") for i in range(13)} | {("c2", "c9")}
    # Two cyclic components linked in one direction through a node outside both, plus an edge to a sink node.
    cyclic_edges = {
        tuple(pair) for pair in ("ab", "ba", "bm", "mx", "xy", "yz", "zx", "yx", "zd")
    }
    return {
        (source, target)
        for source, target in random_edges | chain_edges | cyclic_edges
        if source != target
    }


EDGES = _build_edges()
NODES = sorted({node for edge in EDGES for node in edge} | {"alone"})


def _shortest_paths() -> dict[tuple[str, str], int]:
    hops = {(node, node): 0 for node in NODES} | dict.fromkeys(EDGES, 1)
    for via, source, target in product(NODES, repeat=3):
        if (source, via) in hops and (via, target) in hops:
            hops[source, target] = min(
                hops.get((source, target), len(NODES)),
                hops[source, via] + hops[via, target],
            )
    return hops


HOPS = _shortest_paths()


@pytest.fixture
def edges(spark):
    return spark.createDataFrame(sorted(EDGES), "source string, target string")


@pytest.fixture
def nodes(spark):
    return spark.createDataFrame([(node,) for node in NODES], "node string")


def test_distances(edges, nodes):
    actual_df = shortest_distances(edges, nodes.selectExpr("node AS origin", "node"))
    assert_same_rows(actual_df, [(*pair, hops) for pair, hops in HOPS.items()])


def test_nearest_seeds(edges, nodes):
    seeds = ["alone", "c0", "c8", "t1", "t2", "t3", "a"]
    seed_distances = {
        node: [(HOPS[seed, node], seed) for seed in seeds if (seed, node) in HOPS]
        for node in NODES
    }
    actual_df = nearest_seeds(edges, nodes.filter(nodes.node.isin(seeds)))
    assert_same_rows(
        actual_df,
        [
            (node, *min(candidates))
            for node, candidates in seed_distances.items()
            if candidates
        ],
    )


def test_cycle_edges(edges):
    def get_component_id(node):
        return min(
            other for other in NODES if (node, other) in HOPS and (other, node) in HOPS
        )

    expected = [
        (source, target, get_component_id(source))
        for source, target in EDGES
        if (target, source) in HOPS
    ]
    assert_same_rows(find_cycle_edges(edges), expected)


def test_chain_lengths(edges, nodes):
    cycle_nodes = {source for source, target in EDGES if (target, source) in HOPS}

    @cache
    def get_chain_length(node):
        if any((start, node) in HOPS for start in cycle_nodes):
            return None
        return 1 + max(
            (get_chain_length(source) for source, target in EDGES if target == node),
            default=0,
        )

    assert_same_rows(
        chain_lengths(edges, nodes), [(node, get_chain_length(node)) for node in NODES]
    )


@pytest.mark.parametrize(
    "check", [test_distances, test_nearest_seeds, test_chain_lengths]
)
def test_results_match_with_broadcast_joins_disabled(spark, edges, nodes, check):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        check(edges, nodes)
