"""A toxicity classifier: logistic regression trained with FTRL-proximal (McMahan et al., 2013).

Each text is represented by binary hashed features: words, word stems, bigrams and skip-grams. Each hash slot has its
own learning rate, so rare toxic terms are learned from a few examples while the weights of common words converge.
L1 regularisation keeps uninformative slots at exactly zero, so the broadcast model stays small.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from moraine.llm.columns import apply_text_udf
from moraine.llm.sampling import bounded_sample
from moraine.llm.words import (
    LETTERS_AND_DIGITS,
    Words,
    combine,
    distinct_per_text,
    split_words,
    segment_sums,
)
from moraine.operators.joins import union_all


@dataclass(frozen=True)
class HashingConfig:
    """Feature hashing settings. Words and stems use the lower half of ``2 ** bits`` slots, word pairs the upper."""

    bits: int = 24
    max_skip: int = 1
    stem_chars: int = 4

    def slots(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash slot of every feature occurrence."""
        words = split_words(pc.utf8_lower(texts), LETTERS_AND_DIGITS)
        stems = pc.utf8_slice_codeunits(
            words.vocabulary, 0, self.stem_chars
        ).dictionary_encode()
        stemmed = Words(
            stems.dictionary, stems.indices.to_numpy()[words.codes], words.bounds
        )
        hashes = words.hashes()
        text_indices = words.owners()
        remaining = words.remaining()
        shift = np.uint64(65 - self.bits)
        pair_offset = np.uint64(2 ** (self.bits - 1))
        features = [
            (text_indices, hashes >> shift),
            (text_indices, ~stemmed.hashes() >> shift),
        ]
        for distance in range(1, self.max_skip + 2):
            pair_starts = np.flatnonzero(remaining > distance)
            pair_hashes = combine(
                hashes[pair_starts] + np.uint64(distance),
                hashes[pair_starts + distance],
            )
            features.append(
                (text_indices[pair_starts], pair_offset + (pair_hashes >> shift))
            )
        text_indices, slots = map(np.concatenate, zip(*features))
        return text_indices, slots.view(np.int64)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters, named as in the paper, and the number of training epochs."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 14.0
    l2: float = 0.0
    epochs: int = 4

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Compute the closed-form weights. ``sqrt_n`` is the square root of each slot's sum of squared gradients."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )

    def fit(
        self, examples: Sequence[np.ndarray], labels: np.ndarray, n_slots: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train and return the non-zero slots and their weights. Each example is an array of distinct slots.

        The positive class is weighted by the square root of the negative-to-positive ratio. Without class weighting,
        few of its features would exceed the L1 threshold.
        """
        class_weights = (
            1.0,
            math.sqrt((np.sum(labels == 0) + 1) / (np.sum(labels == 1) + 1)),
        )
        state = np.zeros((n_slots, 2), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(labels)):
                slots, label = examples[i], int(labels[i])
                z, sqrt_n = state.take(slots, axis=0).T
                weights = self.weights(z, sqrt_n)
                grad = class_weights[label] * (float(_sigmoid(weights.sum())) - label)
                new_sqrt_n = np.hypot(sqrt_n, grad)
                state[slots, 0], state[slots, 1] = (
                    z + grad - (new_sqrt_n - sqrt_n) / self.alpha * weights,
                    new_sqrt_n,
                )
        nonzero_slots = np.flatnonzero(np.abs(state[:, 0]) > self.l1)
        return nonzero_slots, self.weights(*state[nonzero_slots].T)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: non-zero ``weights`` ordered by ascending ``slots``. Its size is bounded by the hash space."""

    hashing: HashingConfig
    slots: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples_per_class: int = 6000,
    hashing: HashingConfig = HashingConfig(),
    learner: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train on the full texts of a uniform sample of at most ``max_examples_per_class`` documents per ``label``.

    Feature hashing runs in parallel; the weight updates are sequential, so they run in a single task. Labels other
    than 0 and 1, and labels with no matching document, are ignored. Examples are deduplicated by ``doc_id`` within
    each class. With no training examples, the model scores every text 0.5.
    """
    class_dfs = (
        labels.filter(col("label") == label).select("doc_id", "label")
        for label in (0, 1)
    )
    sample = union_all(
        bounded_sample(class_df, max_examples_per_class, "doc_id")
        for class_df in class_dfs
    )
    bias_slot = 2**hashing.bits

    def extract_features(texts: pa.Array) -> pa.Array:
        slots, offsets = distinct_per_text(*hashing.slots(texts), len(texts))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), slots)

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, targets = [], []
        for batch in batches:
            examples += [
                np.append(row, np.int32(bias_slot))
                for row in batch["slots"].to_numpy(zero_copy_only=False)
            ]
            targets += batch["label"].to_pylist()
        slots, weights = learner.fit(examples, np.array(targets), bias_slot + 1)
        yield pa.record_batch({"slot": slots, "weight": weights.astype(np.float64)})

    coefficients = (
        documents.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select(
            "doc_id",
            "label",
            apply_text_udf(extract_features, pa.list_(pa.int32()), "text").alias(
                "slots"
            ),
        )
        .repartition(1)
        .sortWithinPartitions("doc_id", "label")
        .mapInArrow(train, "slot long, weight double")
        .toArrow()
    )
    slots = coefficients["slot"].to_numpy()
    weights = coefficients["weight"].to_numpy()
    is_bias = slots == bias_slot
    return ToxicityModel(
        hashing, slots[~is_bias], weights[~is_bias], float(weights[is_bias].sum())
    )


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each full text. Null texts and texts with no words use only the bias."""
    hashing, bias = model.hashing, model.bias
    model_bc = documents.sparkSession.sparkContext.broadcast(
        (model.slots, model.weights)
    )

    def score_texts(texts: pa.Array) -> pa.Array:
        model_slots, weights = model_bc.value
        text_indices, slots = hashing.slots(texts)
        in_model = np.isin(slots, model_slots, kind="table")
        slots, offsets = distinct_per_text(
            text_indices[in_model], slots[in_model], len(texts)
        )
        return pa.array(
            _sigmoid(
                bias
                + segment_sums(weights[np.searchsorted(model_slots, slots)], offsets)
            )
        )

    return documents.withColumn(
        "score", apply_text_udf(score_texts, pa.float64(), "text")
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
