"""Render conversations as training text with a loss mask, using a compiled chat template."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    floor,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from moraine.llm.chat_template import compile_template
from moraine.llm.columns import sanitize_text
from moraine.operators.joins import lookup_join
from moraine.operators.ordering import with_row_number
from moraine.sources.folders import checkpoint

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_DIGESTS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatFormat:
    """A chat template over ``messages`` (each with a ``role`` and ``text``) and its delimiting control strings.

    Control strings are template constants. To prevent turn injection, messages are escaped by doubling backslashes
    and inserting a backslash after the first character of each control string. ``turn_pattern`` is a regex that
    parses turns from the rendered output, with the role and text as its two capture groups.
    """

    template: str
    control_strings: Mapping[str, str]
    turn_pattern: str
    options: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(
            len(control) < 2 or "\\" in control
            for control in self.control_strings.values()
        ):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    def escape(self, text: Column) -> Column:
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings.values()
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


FENCED_CHAT_FORMAT = ChatFormat(
    template=(
        "{% for message in messages %}{{ fence }} {{ message.role }} {{ fence }}\n"
        "{% if message.role == 'assistant' %}{% generation %}{{ message.text }}{% endgeneration %}"
        "{% else %}{{ message.text }}{% endif %}{{ end_of_turn }}\n"
        "{% endfor %}"
        "{% if add_generation_prompt %}{{ fence + ' assistant ' + fence }}\n{% endif %}"
    ),
    control_strings={"fence": "###", "end_of_turn": "</turn>"},
    turn_pattern=r"(?s)### (.*?) ###\n(.*?)</turn>\n",
    options={"add_generation_prompt": False},
)


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = FENCED_CHAT_FORMAT,
    max_turns: int = 1024,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows into ``(conv_id, part, is_split, text, loss_spans)`` rows.

    Spans are zero-based, end-exclusive character ranges. A conversation with more than ``max_turns`` turns is
    flagged ``is_split`` and split into parts rendered by different tasks, so no single row or task holds all of it.

    Null roles and texts become empty strings. Null turns sort last, ties are broken by role and text, and duplicate
    rows are all rendered. Rows with a null ID form one conversation. Other columns are ignored.
    """
    render = compile_template(
        chat_format.template, {**chat_format.options, **chat_format.control_strings}
    )
    # Wrap the ID in a struct to get a null-safe grouping and join key.
    df = turns_df.select(
        struct("conv_id").alias("chat"),
        "turn",
        *(sanitize_text(c).alias(c) for c in ("role", "text")),
    )
    message = struct(col("turn").isNull().alias("is_unplaced"), "turn", "role", "text")
    escaped_messages = transform(
        sort_array(collect_list(message)),
        lambda entry: struct(
            *(chat_format.escape(entry[name]).alias(name) for name in ("role", "text"))
        ),
    )
    chunked_df = _with_part(df, message, max_turns)
    parts_df = chunked_df.groupBy("chat.conv_id", "part", "is_split").agg(
        escaped_messages.alias("messages")
    )

    def render_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = zip(
                *(
                    render({"messages": messages.as_py()})
                    for messages in batch["messages"]
                )
            )
            rendered = batch.drop_columns("messages").append_column(
                "text", pa.array(texts, pa.string())
            )
            yield rendered.append_column("loss_spans", pa.array(spans, _SPANS_TYPE))

    added_fields = from_arrow_schema(
        pa.schema({"text": pa.string(), "loss_spans": _SPANS_TYPE})
    )
    return parts_df.mapInArrow(
        render_parts, StructType([*parts_df.drop("messages").schema, *added_fields])
    )


def parse_conversations(
    formatted_df: DataFrame, chat_format: ChatFormat = FENCED_CHAT_FORMAT
) -> DataFrame:
    """Parse formatted text and add ``messages`` and ``loss_text`` (the text in the loss spans), both unescaped."""
    text = col("text")
    unescape = chat_format.unescape
    roles, texts = (
        regexp_extract_all(text, lit(chat_format.turn_pattern), group)
        for group in (1, 2)
    )
    loss_texts = transform(
        "loss_spans",
        lambda span: unescape(text.substr(span.start + 1, span.end - span.start)),
    )
    messages = zip_with(
        roles,
        texts,
        lambda r, t: struct(unescape(r).alias("role"), unescape(t).alias("text")),
    )
    return formatted_df.withColumns(
        {"messages": messages, "loss_text": array_join(loss_texts, "")}
    )


def compute_conversation_digests(
    formatted_df: DataFrame, chat_format: ChatFormat = FENCED_CHAT_FORMAT
) -> DataFrame:
    """Compute counts and SHA-256 digests of each parsed conversation, to reconcile the output with its source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline; ``loss_sha256`` covers the text in
    the loss spans. Single-part conversations are hashed map-side, so their text is not shuffled. Hashing is
    sequential, so the parts of a split conversation stream through one task, a batch at a time.
    """
    turns_expr = r"array_join(transform(messages, message -> message.role || '\n' || message.text || '\n'), '') AS turns"
    parsed_df = parse_conversations(formatted_df, chat_format).selectExpr(
        "*", turns_expr
    )
    parts_df = parsed_df.selectExpr(
        "CAST(conv_id AS long)",
        "part",
        "size(messages) AS n_turns",
        "sha2(turns, 256) AS turns_sha256",
        "length(loss_text) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "length(text) AS formatted_chars",
        "IF(is_split, struct(turns, loss_text), NULL) AS texts",
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(_digest_batches, from_arrow_schema(_DIGEST_SCHEMA))


def _with_part(df: DataFrame, sort_key: Column, max_turns: int) -> DataFrame:
    """Add ``part`` and ``is_split``. Only conversations over ``max_turns`` need row numbers; the rest are part 0."""
    long_ids_df = checkpoint(
        df.groupBy("chat").count().where(col("count") > max_turns).select("chat")
    )
    unsplit_df = df.withColumns({"part": lit(0).cast("long"), "is_split": lit(False)})
    if long_ids_df.isEmpty():
        return unsplit_df
    short_df, long_df = (
        lookup_join(unsplit_df, long_ids_df, ["chat"], how, salt_by="turn, text")
        for how in ("left_anti", "left_semi")
    )
    numbered_df = with_row_number(long_df, ["chat"], [sort_key], "number")
    split_df = numbered_df.withColumns(
        {"part": floor((col("number") - 1) / max_turns), "is_split": lit(True)}
    )
    return short_df.unionByName(split_df.drop("number"))


def _digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, _DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = Counter()
    for part in parts:
        if part["texts"] is None:
            return part
        turns_hash.update(part["texts"]["turns"].encode())
        loss_hash.update(part["texts"]["loss_text"].encode())
        totals.update(
            {name: part[name] for name in ("n_turns", "loss_chars", "formatted_chars")}
        )
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }
