import random
from itertools import combinations

import pyarrow as pa
import pytest

from moraine.llm import jobs
from moraine.llm.components import connected_components
from moraine.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from moraine.llm.minhash import MinHash
from moraine.llm.near_duplicates import drop_near_duplicates, near_duplicate_components
from tests.llm.support import (
    assert_matches_sql,
    collect_by_doc_id,
    documents,
    edge_case_texts,
    generate_prose,
)


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_components(texts: list[str | None], threshold_pct: int) -> list[int]:
    shingle_sets, components = [shingles(text) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 100 * n_shared >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            merged_ids = {components[a], components[b]}
            components = [
                min(merged_ids) if component in merged_ids else component
                for component in components
            ]
    return components


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_corrected_jaccard_estimate_is_unbiased(bits):
    minhash = MinHash(bits=bits)
    rng = random.Random(bits)
    errors = []
    for seed in range(150):
        pair = [
            generate_prose(200, seed),
            apply_random_edits(generate_prose(200, seed), seed % 50, rng),
        ]
        signatures = minhash.pack(
            minhash.minima_of(*minhash.shingle_sets(pa.array(pair)))
        )
        a, b = map(shingles, pair)
        errors.append(
            minhash.estimate(signatures[0], signatures[1:])[0] - len(a & b) / len(a | b)
        )
    assert signatures[0].nbytes == minhash.minima * bits // 8
    assert abs(sum(errors) / len(errors)) < 0.015 and max(map(abs, errors)) < 0.25


def test_split_groups_match_brute_force_near_threshold(spark):
    rng = random.Random(5)
    chain = [generate_prose(120, 1)]
    for _ in range(15):
        chain.append(apply_random_edits(chain[-1], 1, rng))
    borderline = [
        apply_random_edits(generate_prose(120), rng.randint(1, 3), rng)
        for _ in range(150)
    ]
    texts = [
        *edge_case_texts(),
        *chain,
        *borderline,
        *[generate_prose(30, 2)] * 80,
        "SAME",
        "a b",
        "a  B\n",
        "b a",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    results = collect_by_doc_id(
        near_duplicate_components(
            documents(spark, texts), MinHash(85), block_documents=30
        )
    )
    assert [
        results[doc_id]["component_id"] for doc_id in range(len(texts))
    ] == brute_force_components(texts, 85)
    assert [results[doc_id]["n_shingles"] for doc_id in range(len(texts))] == [
        len(shingles(text)) for text in texts
    ]


def test_groups_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.near_duplicate_groups(spark, sample_dir),
        NEAR_DUPLICATE_GROUPS_SQL,
        sample_dir,
    )


def test_deduplication_keeps_one_row_per_group(spark):
    words = generate_prose(24).split()
    at_threshold = " ".join(words[:20])
    below_threshold = " ".join(words[5:])
    texts = [
        generate_prose(24),
        generate_prose(24),
        at_threshold,
        below_threshold,
        generate_prose(24),
        None,
        None,
    ]
    input_df = documents(spark, texts, doc_id=[1, 1, 2, 3, None, 4, 5])
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        1,
        3,
        4,
        5,
    ]


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_long_chain_forms_single_component(spark, tmp_path):
    nodes = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    edges_df = spark.createDataFrame(edges, "node long, component long")
    assert sorted(connected_components(edges_df, str(tmp_path)).collect()) == [
        (node, 0) for node in range(1, 40)
    ]
