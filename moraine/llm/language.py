"""Language identification using whole words, with backoff to progressively shorter character n-grams.

A word in the vocabulary of any language is scored by its log frequency in each language. An out-of-vocabulary word
gets the mean score of its known n-grams, at the highest order that has any. The predicted language has the highest
total score over a text's words. Words are lowercased runs of letters, padded with a space at each end for n-grams.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    left,
    length,
    lit,
    log,
    sequence,
    when,
)

from moraine.llm.columns import (
    SLICE_BYTES,
    apply_text_udf,
    slice_by_bytes,
    sanitize_text,
    with_struct_fields,
)
from moraine.llm.words import LETTERS, Words, concat_ranges, split_words, segment_sums
from moraine.sources.folders import scratch_folder, stage

MAX_LANGUAGES = 10_000

# Feature order reserved for whole words; character n-grams have order n.
WORD_FEATURE_ORDER = 0

# Histogram bins per unit of natural log frequency, used when pruning the model.
_STEPS = 16


@dataclass(frozen=True)
class LanguageModel:
    """A feature-by-language matrix in compressed sparse row (CSR) format.

    ``rows[order][feature]`` is the index of a row, whose entries lie between ``bounds[row]`` and ``bounds[row + 1]``.
    For each entry, ``columns`` holds the language index and ``gains`` holds the log frequency in that language,
    relative to the floor assigned to unseen features.
    """

    languages: list[str]
    rows: dict[int, dict[str, int]]
    bounds: np.ndarray
    columns: np.ndarray
    gains: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Return the score of each word in each language, as an array of shape (languages, words)."""
        rows = np.fromiter(
            map(self.rows[WORD_FEATURE_ORDER].get, words, repeat(-1)),
            np.int64,
            len(words),
        )
        oov_indices = np.flatnonzero(rows < 0)
        backoff_rows = [
            self._longest_known_grams(words[index]) for index in oov_indices.tolist()
        ]
        word_indices = np.r_[
            np.flatnonzero(rows >= 0),
            np.repeat(oov_indices, np.fromiter(map(len, backoff_rows), np.int64)),
        ]
        rows = np.r_[
            rows[rows >= 0], np.fromiter(chain.from_iterable(backoff_rows), np.int64)
        ]

        row_lengths = self.bounds[rows + 1] - self.bounds[rows]
        shape = (len(self.languages), len(words))
        entries = concat_ranges(self.bounds[rows], row_lengths)
        flat_indices = self.columns[entries] * len(words) + np.repeat(
            word_indices, row_lengths
        )
        sums = np.bincount(
            flat_indices, self.gains[entries], shape[0] * shape[1]
        ).reshape(shape)
        return sums / np.maximum(np.bincount(word_indices, minlength=len(words)), 1)

    def _longest_known_grams(self, word: str) -> list[int]:
        padded = f" {word} "
        for order in range(len(self.rows) - 1, WORD_FEATURE_ORDER, -1):
            vocabulary = self.rows[order]
            ngrams = [
                padded[start : start + order]
                for start in range(len(padded) - order + 1)
            ]
            if rows := [vocabulary[ngram] for ngram in ngrams if ngram in vocabulary]:
                return rows
        return []


def fit_language_model(
    documents: DataFrame, longest_gram: int = 5, max_entries: int = 250_000
) -> LanguageModel:
    """Fit a model from word and n-gram counts per ``lang``, ignoring rows with no language or no letters.

    For words and for each n-gram order, the model keeps at most the ``max_entries`` (feature, language) pairs with
    the highest relative frequency. This bounds the broadcast size; rarer words are scored by backoff.
    """
    labelled = documents.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_words, "lang string, feature string, count long"
    )
    with scratch_folder(documents.sparkSession) as scratch_dir:
        word_counts = stage(
            partial_counts.groupBy("lang", "feature").agg(
                F.sum("count").alias("count")
            ),
            scratch_dir,
        )
        ngram_counts = stage(_count_ngrams(word_counts, longest_gram), scratch_dir)
        counts = word_counts.withColumn("order", lit(WORD_FEATURE_ORDER)).unionByName(
            ngram_counts
        )
        totals = stage(
            counts.groupBy("lang", "order").agg(F.sum("count").alias("total")),
            scratch_dir,
        )
        languages = sorted(
            row.lang
            for row in totals.filter(col("order") == WORD_FEATURE_ORDER).take(
                MAX_LANGUAGES + 1
            )
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        frequencies = counts.join(broadcast(totals), ["lang", "order"])
        entries = _keep_most_frequent(
            frequencies.withColumn("level", log(col("count") / col("total"))),
            max_entries,
        )
        return _build_model(languages, entries.toArrow(), longest_gram)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, predicted from the full text, and ``score``, its probability among the model's languages.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties are broken alphabetically.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))
    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    def predict_language(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        if not local_model.languages:
            return pa.array([("und", 0.0)] * len(texts), result_type)
        words = _split_alphabetic_words(texts)
        scores = local_model.word_scores(
            words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        )
        sums = np.stack(
            [
                segment_sums(language_scores[words.codes], words.bounds)
                for language_scores in scores
            ]
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        predictions = pc.if_else(
            has_letter, pa.array(local_model.languages).take(sums.argmax(axis=0)), "und"
        )
        probabilities = pc.if_else(
            has_letter, 1 / np.exp(sums - sums.max(axis=0)).sum(axis=0), 0.0
        )
        return pa.StructArray.from_arrays(
            [predictions, probabilities], result_type.names
        )

    return with_struct_fields(
        documents, apply_text_udf(predict_language, result_type, "text")
    )


def _split_alphabetic_words(texts: pa.Array) -> Words:
    return split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7F\p{L}\p{M}]", " "
        ),
        LETTERS,
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[part]
        for batch in batches
        for part in slice_by_bytes(batch["text"], 4 * SLICE_BYTES)
    ):
        for language in rows["lang"].unique():
            words = _split_alphabetic_words(
                rows["text"].filter(pc.equal(rows["lang"], language))
            )
            features = words.vocabulary.cast(pa.string())
            counts = np.bincount(words.codes)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(counts)),
                    "feature": features,
                    "count": counts,
                }
            )


def _count_ngrams(word_counts: DataFrame, longest_gram: int) -> DataFrame:
    """Derive character n-gram counts from word counts, so each distinct word is split only once per language."""
    letters = word_counts.selectExpr(
        "lang", "count", "explode(array(split(' ' || feature || ' ', ''))) AS letters"
    )
    suffixes_expr = f"transform(letters, (_, start) -> array_join(slice(letters, start + 1, {longest_gram}), ''))"
    suffix_counts = (
        letters.selectExpr("lang", "count", f"explode({suffixes_expr}) AS tail")
        .groupBy("lang", "tail")
        .sum("count")
    )
    # Each n-gram occurrence is a prefix of exactly one of these truncated suffixes.
    ngrams = suffix_counts.select(
        "*", explode(sequence(lit(1), length("tail"))).alias("order")
    )
    features = ngrams.groupBy("lang", "order", left("tail", "order").alias("feature"))
    return features.agg(F.sum("sum(count)").alias("count")).filter("feature != ' '")


def _keep_most_frequent(frequencies: DataFrame, max_entries: int) -> DataFrame:
    """Keep at most ``max_entries`` entries per order, using a histogram to find the lowest frequency cutoff that fits."""
    binned = frequencies.withColumn("step", floor(col("level") * _STEPS))
    cumulative_counts, cutoffs = defaultdict(int), {}
    for order, bin_index, count in sorted(
        binned.groupBy("order", "step").count().collect(), reverse=True
    ):
        cumulative_counts[order] += count
        if cumulative_counts[order] <= max_entries:
            cutoffs[order] = bin_index
    cutoff = coalesce(
        *(
            when(col("order") == order, bin_index)
            for order, bin_index in cutoffs.items()
        ),
        lit(1),
    )
    # Assume an unseen feature is e times rarer than the rarest retained feature.
    gain = col("level") - cutoff / _STEPS + 1
    return binned.filter(col("step") >= cutoff).select(
        "order", "feature", "lang", gain.alias("gain")
    )


def _build_model(
    languages: list[str], entries: pa.Table, longest_gram: int
) -> LanguageModel:
    entries = entries.sort_by(
        [(name, "ascending") for name in ("order", "feature", "lang")]
    )
    rows = {order: {} for order in range(longest_gram + 1)}
    row_offsets = []
    for index, (order, feature) in enumerate(
        zip(entries["order"].to_numpy().tolist(), entries["feature"].to_numpy())
    ):
        if feature not in rows[order]:
            rows[order][feature] = len(row_offsets)
            row_offsets.append(index)
    columns = (
        pc.index_in(entries["lang"], pa.array(languages, pa.string()))
        .to_numpy()
        .astype(np.int64)
    )
    return LanguageModel(
        languages,
        rows,
        np.array([*row_offsets, len(entries)]),
        columns,
        entries["gain"].to_numpy(),
    )
