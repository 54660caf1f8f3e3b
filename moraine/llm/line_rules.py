"""Line-first cleaning: remove the lines that are not prose, then reject the documents that lost too much.

Judging lines first saves a good article that is wrapped in menus, and still rejects a page that is little else.
Lines end at ``\\n``. Blank lines pass, and lines that pass stay exactly as they are. A null text counts as empty, and
is rejected for having too few words. Every row is judged on its own whole text, so repeated rows share a verdict.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    size,
    split,
    struct,
    transform,
    when,
)

from moraine.llm.columns import WORD, apply_text_udf, sanitize_text, with_struct_fields
from moraine.llm.words import Words, split_words, segment_sums

SYMBOL = r"[#*$%&|<>]"
SENTENCE_END = r"""[.!?…।؟]["'”’»)\]]*+(?:\s|$)|[。！？]"""
REPEATED_PUNCTUATION = r"[!?]{2,}"
MENU_SEPARATOR = r"\s[|»›>•·/]\s"

# Whole lines that are site controls, and phrases that mark a short line as a site's small print.
MENU_ENTRIES = (
    "home|menu|search|log ?in|sign (?:in|up)|register|next(?: page)?|previous(?: page)?|back to top|read more|"
    "skip to (?:main )?content|contact us|about us|share|print|reply|add to cart|loading"
)
BOILERPLATE = (
    r"all rights reserved|(?:copyright|©) ?(?:\(c\) )?\d{4}|privacy policy|terms of (?:use|service)|cookie policy|"
    "(?:uses?|accept(?: all)?) cookies|enable javascript|javascript is (?:disabled|required)|lorem ipsum|"
    "subscribe to our newsletter|follow us on|share (?:this )?on (?:facebook|twitter|linkedin)|click here to"
)

_LONE_MENU_ENTRY = rf"(?i)^[\s\p{{Punct}}]*(?:{MENU_ENTRIES})[\s\p{{Punct}}]*$"
_WORD_METRICS_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("n_words", "word_chars", "n_repeat_words")]
)


@dataclass(frozen=True)
class QualityThresholds:
    """Where a line stops being prose, and where a document stops being worth keeping."""

    max_symbol_share: float = 0.1
    min_chars_per_piled_mark: int = 25
    min_chars_per_menu_entry: int = 30
    max_small_print_chars: int = 200
    max_lost_share: float = 0.4
    min_words: int = 50
    max_repeat_percent: int = 50


def first_failed_rule(
    line: Column, limits: QualityThresholds = QualityThresholds()
) -> Column:
    """The first rule that a line fails, of ``navigation``, ``boilerplate`` and ``punctuation``; else null."""

    def count(pattern: str) -> Column:
        return regexp_count(line, lit(pattern))

    chars = length(line)
    is_short = chars <= limits.max_small_print_chars
    is_menu = count(MENU_SEPARATOR) >= greatest(
        lit(2), chars / limits.min_chars_per_menu_entry
    )
    is_noise = (count(SYMBOL) > greatest(lit(2), chars * limits.max_symbol_share)) | (
        count(REPEATED_PUNCTUATION)
        > greatest(lit(1), chars / limits.min_chars_per_piled_mark)
    )
    return (
        when(~line.rlike(WORD), None)
        .when(is_menu | is_short & line.rlike(_LONE_MENU_ENTRY), "navigation")
        .when(is_short & lower(line).rlike(BOILERPLATE), "boilerplate")
        .when(
            is_noise | ~(line.endswith(".") | line.rlike(SENTENCE_END)), "punctuation"
        )
    )


def apply_line_rules(
    documents: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add the cleaned text, the verdict and the measures behind it.

    - ``clean_text``, ``failed_rules`` (one entry per removed line) and ``lost_share`` (of the lines' characters);
    - of the text as it came: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal
      an earlier one) and ``n_repeat_words`` (words in runs of three that occur more than once);
    - ``base_failed``: too short or too repetitive for any cleaning to help; ``kept``: neither that nor too much lost.
    """
    text = sanitize_text("text")
    judged = transform(
        split(text, "\n"),
        lambda line: struct(
            line.alias("line"), first_failed_rule(line, limits).alias("rule")
        ),
    )
    # Passing the judged lines through a lambda computes them once for all their uses.
    cleaned = with_struct_fields(
        documents, transform(array(judged), _summarize_lines)[0]
    )
    measured = with_struct_fields(
        cleaned, apply_text_udf(_compute_word_metrics, _WORD_METRICS_TYPE, "text")
    )
    base_failed = (col("n_words") < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * col("n_words")
    )
    return measured.withColumns(
        {
            "n_symbols": regexp_count(text, lit(SYMBOL)).cast("long"),
            "base_failed": base_failed,
            "kept": ~base_failed & (col("lost_share") <= limits.max_lost_share),
        }
    )


def _summarize_lines(judged: Column) -> Column:
    removed = F.filter(judged, lambda entry: entry["rule"].isNotNull())
    passed = F.filter(judged, lambda entry: entry["rule"].isNull())
    worded = F.filter(judged["line"], lambda line: line.rlike(WORD))
    lost_chars, all_chars = (
        length(array_join(entries["line"], "")) for entries in (removed, judged)
    )
    return struct(
        array_join(passed["line"], "\n").alias("clean_text"),
        removed["rule"].alias("failed_rules"),
        (lost_chars / greatest(all_chars, lit(1))).alias("lost_share"),
        (size(worded) - size(array_distinct(worded))).cast("long").alias("n_dup_lines"),
    )


def _compute_word_metrics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    chars = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    measures = [
        words.counts,
        segment_sums(chars, words.bounds),
        segment_sums(_in_repeated_trigram(words), words.bounds),
    ]
    return pa.StructArray.from_arrays(measures, _WORD_METRICS_TYPE.names)


def _in_repeated_trigram(words: Words) -> np.ndarray:
    """For each word, whether it is in three consecutive words that its text has more than once."""
    starts = np.flatnonzero(words.remaining() >= 3)
    runs = words.owners()[starts]
    # Runs are numbered exactly and grow word by word; one that has become unique cannot repeat any more.
    for step in range(3):
        extended = runs << 32 | words.codes[starts + step]
        _, runs, occurrences = np.unique(
            extended, return_inverse=True, return_counts=True
        )
        repeats = occurrences[runs] > 1
        starts, runs = starts[repeats], runs[repeats]
    covered = np.zeros(len(words.codes), bool)
    covered[np.add.outer(starts, np.arange(3))] = True
    return covered
