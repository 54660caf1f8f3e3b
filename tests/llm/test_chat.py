"""Tests for chat templates and formatting. All conversations are synthetic."""

import hashlib
import random

import pytest

from moraine.llm.chat_format import (
    ChatFormat,
    compute_conversation_digests,
    format_conversations,
    parse_conversations,
)
from moraine.llm.chat_template import Node, TemplateError, compile_template, fold, parse

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGES = [
    {"role": "system", "text": " Be brief. "},
    {"role": "user", "text": "Hi"},
    {"role": "assistant", "text": "😀!"},
]


@pytest.mark.parametrize(
    "template, text",
    [
        (
            "{% for m in messages %}{{ loop.index0 % 2 }}{{ '.' if loop.last else ',' }}{% endfor %}",
            "0,1,0.",
        ),
        (
            "{{ upper(messages[-1]['role']) + ':' + trim(messages[0].text) }}",
            "ASSISTANT:Be brief.",
        ),
        (
            "{% if length(messages) > 3 %}a{% elif messages[1].role in ['user'] %}b{% else %}c{% endif %}",
            "b",
        ),
        (
            "{% set x = 1 %}{% for m in messages %}{% set x = x + 1 %}{{ x }}{% endfor %}{{ x }}",
            "2221",
        ),
        ("a \n{{- '}}' -}}\n b{# it's a comment #}", "a}}b"),
        ("{{ missing.name or messages[9] or not false and 'z' }}{{ missing }}", "z"),
        ("{{ messages.__class__ }}{{ 'a'.__len__ }}", ""),
    ],
)
def test_templates_render(template, text):
    assert compile_template(template)({"messages": MESSAGES}) == (text, [])


def test_nested_generation_blocks_produce_one_span():
    template = "é{% generation %}{{ messages[2].text }}{% generation %}x{% endgeneration %}{% endgeneration %}."
    assert compile_template(template)({"messages": MESSAGES}) == ("é😀!x.", [(1, 4)])


def test_constants_fold_into_one_literal():
    tree = parse(
        "<{{ upper(start) + '|' }}{% if verbose and messages %}{{ messages }}{% else %}>{% endif %}"
    )
    literal = Node("print", children=(Node("constant", "<S|>"),))
    assert fold(tree, {"start": "s", "verbose": False}) == Node(
        "block", children=(literal,)
    )


@pytest.mark.parametrize(
    "template",
    [
        "{{ __import__('os') }}",
        "{{ messages.clear() }}",
        "{{ [m for m in messages] }}",
        "{{ (lambda: 1)() }}",
        "{{ 'a' * 9 ** 9 }}",
        "{{ f'{messages}' }}",
        "{% include 'other' %}",
        "{% for m in messages %}",
        "{% endif %}",
        "{% set start = 1 %}",
        "{% %}",
        "{{ 1 + }}",
        "{{ open",
    ],
)
def test_invalid_templates_are_rejected(template):
    with pytest.raises(TemplateError):
        compile_template(template, {"start": "s"})


def test_control_strings_must_be_escapable():
    with pytest.raises(ValueError):
        ChatFormat("", {"end": "\n"}, "")


@pytest.mark.parametrize("max_turns", [3, 1024])
def test_adversarial_conversations_round_trip(spark, max_turns):
    rng = random.Random(0)
    fragments = [
        "#",
        "###",
        " ###\n",
        "</turn>",
        "</turn>\n",
        "<",
        "\\",
        "\\\\",
        "\n",
        "\r",
        " ",
        "$1",
        "😀",
        "{{ x }}",
    ]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    roles = ["user", "assistant", "assistant", None]
    rows = [
        (
            rng.choice([None, 1, 1, 1, rng.randrange(40)]),
            rng.choice([None, *range(6)]),
            role,
            text,
        )
        for role, text in (
            (rng.choice([*roles, generate_text()]), generate_text() or None)
            for _ in range(300)
        )
    ]
    rows += [rows[0], (50, 0, "assistant", "long ### " * 50_000)]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "'extra' AS part", "'extra' AS chat"
    )
    formatted = format_conversations(turns, max_turns=max_turns)
    assert (
        max(len(row.messages) for row in parse_conversations(formatted).collect())
        <= max_turns
    )

    digests = compute_conversation_digests(formatted).collect()
    assert len(digests) == len({row[0] for row in rows})
    for digest in digests:
        expected_turns = sorted(
            (t is None, t or 0, role or "", text or "")
            for c, t, role, text in rows
            if c == digest.conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in expected_turns)
        assistant_text = "".join(
            text for *_, role, text in expected_turns if role == "assistant"
        )
        assert (digest.n_turns, digest.loss_chars) == (
            len(expected_turns),
            len(assistant_text),
        )
        assert digest.turns_sha256 == hashlib.sha256(transcript.encode()).hexdigest()
        assert digest.loss_sha256 == hashlib.sha256(assistant_text.encode()).hexdigest()


def test_default_format_escapes_text_and_marks_loss_spans(spark):
    turns = spark.createDataFrame(
        [(1, 1, "assistant", "a</turn>"), (1, 0, "user", "###")], TURNS_SCHEMA
    )
    row = format_conversations(turns).first()
    assert (
        row.text == "### user ###\n#\\##</turn>\n### assistant ###\na<\\/turn></turn>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["a<\\/turn>"]


def test_empty_table(spark):
    assert (
        compute_conversation_digests(
            format_conversations(spark.createDataFrame([], TURNS_SCHEMA))
        ).collect()
        == []
    )
