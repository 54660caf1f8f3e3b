"""Detect and remove benchmark contamination in training documents.

Benchmark items are indexed in a suffix automaton, and each document's words stream through it once, with no shuffle.
Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match counts as an overlap
if it is at least ``window`` words long or covers an entire item that is shorter than that.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_prepend,
    array_sort,
    col,
    concat,
    explode,
    flatten,
    greatest,
    lit,
    try_element_at,
    when,
    zip_with,
)

from moraine.llm.columns import apply_text_udf, sanitize_text, unique_column_name
from moraine.llm.suffix_automaton import SuffixAutomaton
from moraine.llm.words import LETTERS_AND_DIGITS
from moraine.sources.folders import checkpoint

BenchmarkItem = tuple[str | None, str]

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SPAN_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("first_word", "end_word", "start", "end")]
)
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "longest_match": pa.int32(),
        "spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)


def find_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_hit_percent: int = 5,
    block_chars: int = 2**21,
) -> DataFrame:
    """Add columns describing each document's overlap with a benchmark of ``item_id`` and ``text`` rows.

    - ``spans``: the merged overlaps, as zero-based, end-exclusive ranges of words (``first_word``, ``end_word``) and
      characters (``start``, ``end``); ``clean_text``: the text with those spans removed;
    - ``n_words``, ``n_hit`` (words in spans), ``longest_match`` (with any item) and ``item_ids``, sorted as strings;
    - ``contaminated``: the spans cover at least ``max_hit_percent`` of the words, so the document should be dropped.

    Null texts and texts without words never match, on either side. Items with a null id still match but are omitted
    from ``item_ids``, which is deduplicated. An automaton holds at most ``block_chars`` characters, or one longer item,
    and uses about 100 bytes per character. A larger benchmark takes one pass per block and gives the same result.
    """
    overlaps_col = unique_column_name(documents, "found")
    df = documents
    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, block_chars)):
        overlap = array(
            apply_text_udf(_WindowIndex(items, window).overlaps, _OVERLAP_TYPE, "text")
        )
        if block_index:
            df = checkpoint(df)
            overlap = concat(overlaps_col, overlap)
        df = df.withColumn(overlaps_col, explode(array(overlap)))

    overlaps = col(overlaps_col)
    spans = col("spans")
    hit_count = col("n_hit")
    merged_columns = {
        "n_words": overlaps[0]["n_words"],
        "longest_match": array_max(overlaps["longest_match"]),
        "item_ids": array_sort(array_distinct(flatten(overlaps["item_ids"]))),
        "spans": when(F.size(overlaps) == 1, overlaps[0]["spans"]).otherwise(
            _merge_spans(flatten(overlaps["spans"]))
        ),
    }
    n_hit = aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end_word"] - span["first_word"],
    )
    return (
        df.withColumns(merged_columns)
        .withColumns({"n_hit": n_hit, "clean_text": _remove_spans(spans, col("text"))})
        .withColumn(
            "contaminated",
            (hit_count > 0) & (100 * hit_count >= max_hit_percent * col("n_words")),
        )
        .drop(overlaps_col)
    )


class _WindowIndex:
    """Suffix automaton over benchmark items, indexing the windows that end in each state and the items containing them."""

    def __init__(self, items: Sequence[BenchmarkItem], window: int):
        sequences = [
            (item_id, words)
            for item_id, text in items
            if (words := _normalise_words(text.encode()))
        ]
        self.automaton = SuffixAutomaton(words for _, words in sequences)
        self.shortest = min([window, *(len(words) for _, words in sequences)])
        links = self.automaton.links
        lengths = self.automaton.lengths

        # Windows are keyed by (automaton state, word count).
        self.items: dict[tuple[int, int], set[str | None]] = defaultdict(set)
        for item_id, words in sequences:
            size, state = min(window, len(words)), 0
            for end, word in enumerate(words, start=1):
                state = self.automaton.edges[state][word]
                while lengths[links[state]] >= size:
                    state = links[state]
                if end >= size:
                    self.items[state, size].add(item_id)

        self.ending_in: list[tuple[tuple[int, int], ...]] = [()] * len(links)
        for state, size in self.items:
            self.ending_in[state] += ((state, size),)
        for state in sorted(range(1, len(links)), key=lengths.__getitem__):
            self.ending_in[state] += self.ending_in[links[state]]

    def overlaps(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._overlap(text) for text in texts.cast(pa.large_binary()).to_pylist()],
            _OVERLAP_TYPE,
        )

    def _overlap(self, text: bytes) -> tuple:
        words = _normalise_words(text)
        longest_match = 0
        spans = []
        matched_windows = set()
        for end, state, length in self.automaton.matches(words, self.shortest):
            longest_match = max(longest_match, length)
            if windows := [
                window for window in self.ending_in[state] if window[1] <= length
            ]:
                matched_windows.update(windows)
                start = end - max(size for _, size in windows)
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        char_offsets = (
            [word.span() for word in _WORD.finditer(text.decode())] if spans else []
        )
        item_ids = {
            item_id for window in matched_windows for item_id in self.items[window]
        } - {None}
        span_records = [
            (start, end, char_offsets[start][0], char_offsets[end - 1][1])
            for start, end in spans
        ]
        return len(words), longest_match, span_records, list(item_ids)


def _normalise_words(text: bytes) -> list[bytes]:
    return text.translate(LETTERS_AND_DIGITS).split()


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield benchmark items in blocks of bounded size, or a single empty block if the benchmark is empty."""
    block, char_count = [], 0
    for item_id, text in benchmark.select(
        col("item_id").cast("string"), sanitize_text("text")
    ).toLocalIterator():
        if block and char_count + len(text) >= block_chars:
            yield block
            block, char_count = [], 0
        block.append((item_id, text))
        char_count += len(text) + 1
    yield block


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""

    def merge_or_append(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged = last
        for field in ("end_word", "end"):
            merged = merged.withField(field, greatest(last[field], span[field]))
        extended = array_append(F.slice(acc, 1, F.size(acc) - 1), merged)
        return when(last["end_word"] >= span["first_word"], extended).otherwise(
            array_append(acc, span)
        )

    return aggregate(array_sort(spans), F.slice(spans, 1, 0), merge_or_append)


def _remove_spans(spans: Column, text: Column) -> Column:
    sanitized = sanitize_text(text)
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(sanitized))
    segments = zip_with(
        starts, ends, lambda start, end: sanitized.substr(start + 1, end - start)
    )
    return when(F.size(spans) > 0, array_join(segments, "")).otherwise(text)
