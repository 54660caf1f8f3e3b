import numpy as np
import pyarrow.parquet as pq
import pytest

from moraine.llm import jobs
from moraine.llm.quality_ranker import (
    FEATURES,
    fit_ranker,
    flag_top_share,
    minimise_logistic_loss,
    preferences_from_labels,
    with_features,
    with_probability,
    with_strength,
)
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    labels,
    edge_case_texts,
    generate_prose,
)


def test_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(20_000, 3))
    first_wins = rng.random(len(feature_diffs)) < 1 / (
        1 + np.exp(-feature_diffs @ true_weights)
    )
    fitted_weights = minimise_logistic_loss(
        np.where(first_wins[:, None], feature_diffs, -feature_diffs), l2=0.1
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_predicts_held_out_labels(spark, larger_sample_dir):
    results = collect_by_doc_id(jobs.quality_scores(spark, larger_sample_dir))
    ground_truth = pq.read_table(f"{larger_sample_dir}/labels.parquet").to_pylist()
    correct = [
        row["predicted"] == label["quality"]
        for label in ground_truth
        if (row := results[label["doc_id"]])["held_out"]
    ]
    assert len(correct) > 50 and np.mean(correct) > 0.95
    assert np.mean([row["kept"] for row in results.values()]) == pytest.approx(
        0.85, abs=0.01
    )


def test_ranks_and_scores_edge_case_rows(spark):
    # Synthetic spam is the losing side of the preference pairs; prose is preferred.
    texts = [
        generate_prose(80),
        generate_prose(90, 1),
        "BUY!! NOW!! " * 40,
        "$$$ ### " * 30,
        *edge_case_texts(),
    ]
    features_df = with_features(documents(spark, texts))
    pairs_df = spark.createDataFrame(
        [(0, 2), (0, 2), (1, 3), (None, 2), (0, 77)], "winner_id long, loser_id long"
    )
    ranked_df = with_strength(features_df, fit_ranker(features_df, pairs_df))
    results = collect_by_doc_id(
        with_probability(
            ranked_df, labels(spark, [(0, 1), (1, 1), (2, 0), (3, None), (None, 0)])
        )
    )
    assert results[1]["score"] > 0.5 > results[3]["score"]
    assert len(results) == len(texts) and all(
        0 <= row["score"] <= 1 for row in results.values()
    )
    assert results[4]["score"] == results[5]["score"] and results[4]["a.b c"] == "extra"


def test_single_class_yields_no_preferences_and_zero_weights(spark):
    pairs_df = preferences_from_labels(labels(spark, [(0, 1), (1, 1)]))
    assert fit_ranker(with_features(documents(spark, [])), pairs_df) == [0] * len(
        FEATURES
    )


def test_score_defaults_to_half_without_labels(spark):
    assert (
        with_probability(
            spark.sql("SELECT 1L AS doc_id, 3D AS strength"), labels(spark, [])
        )
        .first()
        .score
        == 0.5
    )


@pytest.mark.parametrize(
    "strengths, share, kept",
    [
        ([1, 2, 2, 3], 0.5, [2, 2, 3]),
        ([1, 2], 0, []),
        ([1, 2], 1, [1, 2]),
        ([], 0.5, []),
    ],
)
def test_top_share_keeps_ties_at_threshold(spark, strengths, share, kept):
    ranked_df = spark.createDataFrame(
        [(float(strength),) for strength in strengths], "strength double"
    )
    assert (
        sorted(
            row.strength
            for row in flag_top_share(ranked_df, share).collect()
            if row.kept
        )
        == kept
    )
