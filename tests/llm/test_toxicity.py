import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from moraine.llm import jobs
from moraine.llm.toxicity import FtrlConfig, HashingConfig, fit_toxicity, with_toxicity
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    labels,
    edge_case_texts,
    generate_prose,
)


def test_ftrl_updates_match_published_algorithm():
    ftrl = FtrlConfig(alpha=0.5, beta=1, l1=0.8, l2=0.3, epochs=1)
    examples = [np.array(slots) for slots in ([0, 1], [1, 2], [0, 3], [2, 4])] * 3
    targets = np.array([1, 0] * 6)
    z, n = [0.0] * 6, [0.0] * 6

    def compute_weight(slot: int) -> float:
        excess = max(abs(z[slot]) - ftrl.l1, 0)
        return -math.copysign(excess, z[slot]) / (
            (ftrl.beta + math.sqrt(n[slot])) / ftrl.alpha + ftrl.l2
        )

    for index in np.random.default_rng(0).permutation(len(targets)):
        gradient = (
            1 / (1 + math.exp(-sum(map(compute_weight, examples[index]))))
            - targets[index]
        )
        for slot in examples[index]:
            z[slot] += gradient - (
                math.sqrt(n[slot] + gradient**2) - math.sqrt(n[slot])
            ) / ftrl.alpha * compute_weight(slot)
            n[slot] += gradient**2
    expected = {slot: compute_weight(slot) for slot in range(6) if compute_weight(slot)}
    assert 0 < len(expected) < 5
    assert dict(zip(*ftrl.fit(examples, targets, 6))) == pytest.approx(
        expected, rel=1e-4
    )


def test_learns_skip_gram_with_sparse_weights(spark):
    # Synthetic texts: both classes use the same words, and only "you ... pest" in that order is toxic.
    def make_text(seed: int) -> str:
        word_pair = ("you", "pest") if seed % 2 else ("pest", "you")
        return f"{generate_prose(8, seed)} {word_pair[0]} w{seed} {word_pair[1]} {generate_prose(8, -seed - 1)}"

    texts = [*map(make_text, range(300)), *edge_case_texts()]
    labels_df = labels(
        spark,
        [
            *((seed, seed % 2) for seed in range(200)),
            (300, 0),
            (301, None),
            (None, 1),
            (999, 1),
        ],
    )
    input_df = documents(spark, texts)
    model = fit_toxicity(input_df, labels_df, max_examples_per_class=80)
    results = collect_by_doc_id(with_toxicity(input_df, model))
    assert all((results[seed]["score"] > 0.7) == seed % 2 for seed in range(200, 300))
    assert len(model.slots) < 10
    assert len(results) == len(texts) and all(
        0 <= row["score"] <= 1 for row in results.values()
    )
    assert results[300]["score"] == results[301]["score"]


def test_predicts_held_out_labels(spark, larger_sample_dir):
    results = collect_by_doc_id(jobs.toxicity_scores(spark, larger_sample_dir))
    ground_truth = pq.read_table(f"{larger_sample_dir}/labels.parquet").to_pylist()
    held_out = [
        (label["toxic"], row["score"])
        for label in ground_truth
        if (row := results[label["doc_id"]])["held_out"]
    ]
    clean_scores, toxic_scores = (
        np.array([score for label, score in held_out if label == target])
        for target in (0, 1)
    )
    assert np.mean(toxic_scores[:, None] > clean_scores) > 0.85
    assert np.mean(toxic_scores >= 0.7) >= 0.5 and np.mean(clean_scores >= 0.7) < 0.03


def test_score_defaults_to_half_without_training_data(spark):
    model = fit_toxicity(
        documents(spark, []), labels(spark, []), hashing=HashingConfig(bits=8)
    )
    assert with_toxicity(documents(spark, ["any text"]), model).first().score == 0.5
    assert with_toxicity(documents(spark, []), model).collect() == []
