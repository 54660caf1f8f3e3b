"""Rank documents by quality using a Bradley-Terry model trained on pairwise preferences.

A document's strength is a weighted sum of its text features. The probability that one document is preferred to
another is the logistic function of the difference between their strengths. Usage::

    features_df = with_features(documents)
    weights = fit_ranker(features_df, preferences)
    top_df = flag_top_share(with_strength(features_df, weights), 0.9).where("kept")

Each step re-evaluates its input, so materialise ``features_df`` without the text column first. Features are also
computed for null and empty texts, and long texts are never truncated.
"""

from __future__ import annotations

import math
import operator
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    min_by,
    sequence,
    tanh,
    when,
)

from moraine.llm.columns import apply_text_udf
from moraine.llm.sampling import bounded_sample, draw

# Character classes whose relative frequencies are used as features.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "separators": "|/\\",
    "symbols": "#*$%&<>{}[]=+@^~_",
    "blanks": string.whitespace,
}
FEATURES = (
    *CHARACTER_CLASSES,
    "stuttered_words",
    "distinct_words",
    "distinct_lines",
    "finished_lines",
    "compressed_size",
    "length",
)

# Round strengths to this many decimal places to keep their exact histogram small.
STRENGTH_DECIMALS = 3

_CLASS_OF_BYTE = bytes(
    next(
        (
            class_idx
            for class_idx, chars in enumerate(CHARACTER_CLASSES.values())
            if chr(byte) in chars
        ),
        255,
    )
    for byte in range(256)
)


def with_features(documents: DataFrame) -> DataFrame:
    """Add a ``features`` array with the :data:`FEATURES` values for ``text``, each in [0, 1]."""

    def extract_batch(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        return pa.array(
            [
                _extract_features(text, compressor)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        )

    return documents.withColumn(
        "features", apply_text_udf(extract_batch, pa.list_(pa.float32()), "text")
    )


def preferences_from_labels(labels: DataFrame, rounds: int = 8) -> DataFrame:
    """Build ``winner_id``/``loser_id`` pairs from ``doc_id`` and a 0/1 ``label``, ignoring other labels and null ids.

    Each round hashes the documents into as many buckets as there are rows in the minority class, then pairs one
    document from each class per bucket. The number of pairs therefore scales linearly with the number of labels. The
    result is empty if only one class is present.
    """
    labelled_df = labels.filter("label IN (0, 1) AND doc_id IS NOT NULL").select(
        "doc_id", "label"
    )
    n_buckets = min(
        labelled_df.agg(
            expr("count_if(label = 0)"), expr("count_if(label = 1)")
        ).first()
    )
    rounds_df = labelled_df.withColumn("round", explode(sequence(lit(1), lit(rounds))))
    bucket = floor(draw("doc_id", "round") * n_buckets).alias("match")

    def sample(label: int) -> Column:
        return min_by(
            "doc_id", when(col("label") == label, draw("doc_id", "round", seed=1))
        )

    return (
        rounds_df.groupBy("round", bucket)
        .agg(sample(1).alias("winner_id"), sample(0).alias("loser_id"))
        .dropna()
    )


def fit_ranker(
    features_df: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 100_000,
    l2: float = 0.1,
) -> list[float]:
    """Fit feature weights by minimising the logistic loss on the feature differences between winners and losers.

    Training uses a uniform sample of at most ``max_pairs`` preferences. Pairs that reference an unknown document are
    ignored, and duplicate pairs count once per occurrence. If there are no pairs, all weights are 0.
    """
    pairs = bounded_sample(
        preferences.select("winner_id", "loser_id").dropna(),
        max_pairs,
        "winner_id",
        "loser_id",
    )
    pair_ids = pairs.toArrow()
    ids = features_df.sparkSession.createDataFrame(pair_ids).select(
        explode(array(*pairs.columns)).alias("doc_id")
    )
    matched_df = features_df.select("doc_id", "features").join(
        broadcast(ids), "doc_id", "left_semi"
    )
    feature_table = (
        matched_df.groupBy("doc_id").agg(F.min("features").alias("features")).toArrow()
    )
    features_by_id = dict(
        zip(feature_table["doc_id"].to_pylist(), feature_table["features"].to_numpy())
    )
    differences = [
        features_by_id[winner] - features_by_id[loser]
        for winner, loser in zip(
            pair_ids["winner_id"].to_pylist(), pair_ids["loser_id"].to_pylist()
        )
        if winner in features_by_id and loser in features_by_id
    ]
    return minimise_logistic_loss(
        np.reshape(differences, (-1, len(FEATURES))), l2
    ).tolist()


def with_strength(features_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add each document's Bradley-Terry ``strength``."""
    weighted_sum = sum(
        col("features")[idx] * weight for idx, weight in enumerate(weights)
    )
    return features_df.withColumn("strength", F.round(weighted_sum, STRENGTH_DECIMALS))


def flag_top_share(ranked_df: DataFrame, fraction: float) -> DataFrame:
    """Add a ``kept`` flag for the top ``fraction`` of documents by strength. All ties at the threshold are kept."""
    histogram = ranked_df.groupBy("strength").count()
    n_ranked_above = F.sum("count").over(Window.orderBy(desc("strength"))) - col(
        "count"
    )
    is_top = n_ranked_above < fraction * F.sum("count").over(Window.partitionBy())
    threshold = (
        histogram.withColumn("inside", is_top)
        .filter("inside")
        .agg(F.min("strength"))
        .first()[0]
    )
    return ranked_df.withColumn(
        "kept", coalesce(col("strength") >= lit(threshold), lit(False))
    )


def with_probability(
    ranked_df: DataFrame, labels: DataFrame, max_labels: int = 100_000
) -> DataFrame:
    """Add ``score``, the calibrated probability that ``label`` is 1 given the strength.

    Pairwise preferences only determine differences in strength, so a slope and intercept are fitted on a uniform
    sample of at most ``max_labels`` labels. If there are no labels, every score is 0.5.
    """
    sample = bounded_sample(
        labels.filter("label IN (0, 1)").select("doc_id", "label"), max_labels, "doc_id"
    )
    train = (
        ranked_df.select("doc_id", "strength")
        .join(broadcast(sample), "doc_id")
        .toArrow()
        .sort_by("doc_id")
    )
    signs = 2.0 * train["label"].to_numpy() - 1
    slope, bias = minimise_logistic_loss(
        np.column_stack([signs * train["strength"].to_numpy(), signs]), 0.01
    ).tolist()
    return ranked_df.withColumn(
        "score", (1 + tanh((slope * col("strength") + bias) / 2)) / 2
    )


def minimise_logistic_loss(examples: np.ndarray, l2: float) -> np.ndarray:
    """Find the ``w`` that minimises ``sum(log(1 + exp(-examples @ w))) + l2 / 2 * w @ w`` using damped Newton steps."""
    examples = examples.astype(np.float64)
    weights = np.zeros(examples.shape[1])

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -examples @ candidate).sum()
            + l2 / 2 * candidate @ candidate
        )

    while True:
        error_probs = (1 - np.tanh(examples @ weights / 2)) / 2
        hessian = (
            examples.T * (error_probs * (1 - error_probs))
        ) @ examples + l2 * np.eye(len(weights))
        step = np.linalg.solve(hessian, error_probs @ examples - l2 * weights)
        prev_loss = loss(weights)
        while loss(weights + step) > prev_loss:
            step /= 2
        weights += step
        if prev_loss - loss(weights) < 1e-9:
            return weights


def _extract_features(text: bytes, compressor: zstandard.ZstdCompressor) -> list[float]:
    byte_classes = text.translate(_CLASS_OF_BYTE)
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_bytes, n_words, n_lines = (max(len(parts), 1) for parts in (text, words, lines))
    # The square root amplifies small ratios, so even a little noise has a strong effect on the feature.
    return [
        *(
            math.sqrt(byte_classes.count(class_idx) / n_bytes)
            for class_idx in range(len(CHARACTER_CLASSES))
        ),
        math.sqrt(sum(map(operator.eq, words, words[1:])) / n_words),
        len(set(words)) / n_words,
        len(set(lines)) / n_lines,
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / n_lines,
        min(len(compressor.compress(text)) / n_bytes, 1.0),
        math.log2(n_words) / 32,
    ]
