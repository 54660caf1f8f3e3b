"""Detect licence statements using prioritised signature rules.

Text is normalised to words separated by single spaces, with ASCII letters lowercased, so matching ignores comment
markers, line breaks and punctuation. Each rule is a regular expression over the normalised text and is only evaluated
on texts that contain one of its keywords. The rules are defined in ``license_rules.txt``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    create_map,
    lit,
    transform,
)

from moraine.llm.columns import apply_text_udf, with_struct_fields
from moraine.llm.words import LETTERS_AND_DIGITS

# Rule kinds in ascending priority order, mapped to the confidence that a matching text is under that licence.
CONFIDENCE = {
    "hint": 0.3,
    "family": 0.6,
    "name": 0.8,
    "version": 0.9,
    "wording": 0.95,
    "veto": 0.0,
}

_DETECTION_TYPE = pa.struct(
    {
        "label": pa.string(),
        "kind": pa.string(),
        "pattern": pa.string(),
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "suppressed": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "detections": pa.list_(_DETECTION_TYPE)}
)


@dataclass(frozen=True)
class Rule:
    """A detection rule. ``pattern`` matches whole words, and every match must contain a word from ``keywords``."""

    kind: str
    label: str
    keywords: tuple[str, ...]
    pattern: str


def parse_rules(table: str) -> list[Rule]:
    """Parse one rule per line: kind, label, comma-separated keywords and pattern. ``#`` starts a comment line."""
    lines = (
        line.split(maxsplit=3)
        for line in table.splitlines()
        if line.strip() and not line.startswith("#")
    )
    return [
        Rule(kind, label, tuple(keywords.split(",")), pattern)
        for kind, label, keywords, pattern in lines
    ]


def load_standard_rules() -> list[Rule]:
    return parse_rules(
        files(__package__).joinpath("license_rules.txt").read_text(encoding="utf-8")
    )


def scan_licenses(
    documents: DataFrame, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Scan each full text and add ``n_words``, all ``detections``, and the active ones' ``labels`` and ``score``.

    Detections are resolved by descending priority, then descending length, then rule order. A detection is
    ``suppressed`` if it overlaps an active (unsuppressed) one of higher priority, or is contained in any active one.
    For example, "GNU Lesser General Public License" is not also labelled GPL, and a ``veto`` such as "not licensed
    under the MIT License" produces no label. The score is the highest confidence among active detections. Null and
    empty texts have no words, no labels and score 0. Rows are scanned independently, so duplicates get the same result.
    """
    scanner = _Scanner(load_standard_rules() if rules is None else rules)
    active = F.filter(
        "detections",
        lambda detection: ~detection["suppressed"] & (detection["kind"] != "veto"),
    )
    confidence = create_map(
        *(lit(value) for entry in CONFIDENCE.items() for value in entry)
    )
    return with_struct_fields(
        documents, apply_text_udf(scanner.scan, _SCAN_RESULT_TYPE, "text")
    ).withColumns(
        {
            "labels": array_sort(array_distinct(active["label"])),
            "score": coalesce(
                array_max(transform(active["kind"], lambda kind: confidence[kind])),
                lit(0.0),
            ),
        }
    )


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self.rules = list(rules)
        self.priorities = [list(CONFIDENCE).index(rule.kind) for rule in rules]
        # Use a lookahead from the space before each word so that overlapping matches are also found.
        self.patterns = [
            re.compile(f" (?=({rule.pattern}) )".encode()) for rule in rules
        ]
        self.gated_by: dict[bytes, list[int]] = defaultdict(list)
        for rule_idx, rule in enumerate(rules):
            for keyword in rule.keywords:
                self.gated_by[keyword.encode()].append(rule_idx)
        self.keywords = frozenset(self.gated_by)

    def scan(self, texts: pa.Array) -> pa.Array:
        tokenized = (
            text.translate(LETTERS_AND_DIGITS).split()
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(
            [(len(words), self._resolved(self._matches(words))) for words in tokenized],
            _SCAN_RESULT_TYPE,
        )

    def _matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield the start word index, exclusive end index and rule index of each match."""
        candidates = {
            rule_idx
            for keyword in self.keywords.intersection(words)
            for rule_idx in self.gated_by[keyword]
        }
        padded_text = b" %b " % b" ".join(words) if candidates else b""
        for rule_idx in candidates:
            prev_offset = start = 0
            for match in self.patterns[rule_idx].finditer(padded_text):
                start += padded_text.count(b" ", prev_offset, match.start())
                prev_offset = match.start()
                yield start, start + match[1].count(b" ") + 1, rule_idx

    def _resolved(self, matches: Iterator[tuple[int, int, int]]) -> list[tuple]:
        ranked = sorted(
            (-self.priorities[idx], start - end, idx, start, end)
            for start, end, idx in matches
        )
        active_by_word, detections = defaultdict(list), []
        for rank, _, rule_idx, start, end in ranked:
            overlapping = {
                span
                for word_idx in range(start, end)
                for span in active_by_word[word_idx]
            }
            suppressed = any(
                other_rank < rank or low <= start and end <= high
                for other_rank, low, high in overlapping
            )
            for word_idx in () if suppressed else range(start, end):
                active_by_word[word_idx].append((rank, start, end))
            rule = self.rules[rule_idx]
            detections.append(
                (rule.label, rule.kind, rule.pattern, start, end, suppressed)
            )
        return sorted(detections, key=lambda detection: detection[3])
