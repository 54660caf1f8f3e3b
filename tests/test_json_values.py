"""Tests for JSON parsing and serialization against Python's parser. The corrupted inputs are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from moraine.functions.json_values import (
    json_type,
    to_json_object,
    parse_object,
    parse_records,
    plain_text,
)
from moraine.functions.values import (
    as_flag,
    as_number,
    as_text,
    as_utc_time,
    as_wall_time,
    value_identity,
)
from moraine.model import COUNT, MONEY

TRICKY_TEXT = st.text(
    st.sampled_from([*'"\\:,[]{} \n1.-eaNé📦']), max_size=8
) | st.text(max_size=5)
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | TRICKY_TEXT
)
VALUES = st.recursive(
    SCALARS,
    lambda inner: st.lists(inner) | st.dictionaries(TRICKY_TEXT, inner),
    max_leaves=5,
)
JSON_FORMAT_OPTIONS = (
    {},
    {"separators": (",", ":")},
    {"separators": (" , ", " :\t"), "ensure_ascii": False},
    {"indent": 2},
)
VALID_JSON_TEXTS = [
    r'{"a": "x: ", "b":-1.5, "c":"\u00e9\n", "a": true}',
    r'{"a": "x:", "b": -1.5, "c": {"d": "\"\\"}, "a": true}',
    '{"a":[1.50,"s",{"":""}],"n":null}',
    '{"":""}',
]


def parse_reference_object(text: str | None):
    """Parse a JSON object in Python, keeping numeric literals verbatim. Return None for any other input."""

    def tag_number(literal):
        return ("number", literal)

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text,
            parse_int=tag_number,
            parse_float=tag_number,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def evaluate(spark, expression: str, texts: list[str | None]) -> list:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.selectExpr(expression).collect()]


def apply_reader(spark, reader, values: list[str]) -> list:
    """Evaluate the SQL expression built by `reader` on each JSON value."""
    df = spark.createDataFrame(
        [(f'{{"v": {value}}}',) for value in values], "text string"
    )
    parsed_df = df.selectExpr(f"{parse_records('text')}[0] AS members")
    return [row[0] for row in parsed_df.selectExpr(reader("members.v")).collect()]


def assert_round_trip(spark, texts: list[str | None]) -> None:
    for text, serialized in zip(
        texts, evaluate(spark, to_json_object(parse_object("text")), texts)
    ):
        assert parse_reference_object(serialized) == parse_reference_object(text), text
        assert (serialized is None) == (parse_reference_object(text) is None), text


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.dictionaries(TRICKY_TEXT, VALUES, max_size=4), min_size=20, max_size=30)
)
def test_round_trip_preserves_arbitrary_objects(spark, objects):
    assert_round_trip(
        spark,
        [
            json.dumps(value, **options)
            for value in objects
            for options in JSON_FORMAT_OPTIONS
        ],
    )


def test_round_trip_preserves_numeric_literals(spark):
    rng = random.Random(1)
    numbers = [
        "-0",
        "0.0",
        "-0.0",
        "1.50",
        "1e2",
        "1E+2",
        "0.0001",
        "0.001",
        "12345678.5",
        "9" * 60,
        "0." + "3" * 60,
    ]
    numbers += [
        f"{rng.uniform(-1, 1) * 10 ** rng.randint(-4, 9):.{rng.randint(0, 12)}f}"
        for _ in range(20_000)
    ]
    assert_round_trip(spark, [f'{{"n": {number}}}' for number in numbers])


def make_corrupted_texts(source_texts: list[str], count: int) -> list[str]:
    """Return `count` randomly chosen source texts, each with up to three small mutations."""
    rng = random.Random(2)
    fragments = [
        *"{}[]\":,\\ \n-.e01'",
        "",
        "null",
        "NaN",
        "Infinity",
        ',{"":""}]',
        "}{",
        '"":""',
        "}\n{",
    ]

    def corrupt(text: str) -> str:
        for _ in range(rng.randint(1, 3)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.choice([0, 0, 1, 2, 9]) :]
            )
        return text

    return [corrupt(rng.choice(source_texts)) for _ in range(count)]


def test_parse_object_matches_python_on_corrupted_input(spark):
    assert_round_trip(
        spark,
        [
            None,
            "",
            " ",
            "null",
            "1",
            '""',
            "[]",
            *make_corrupted_texts(VALID_JSON_TEXTS, 30_000),
        ],
    )


def test_parse_records_matches_python_on_corrupted_input(spark):
    def parse_keys(text: str) -> list[str] | None:
        try:
            record = json.loads(text, parse_constant={"NaN": None}.__getitem__)
        except (KeyError, ValueError):
            return None
        return sorted(record) if isinstance(record, dict) else None

    def parse_keys_per_record(body: str) -> list[list[str]] | None:
        if parse_keys(body) is not None:
            return [parse_keys(body)]
        record_keys = [parse_keys(line) for line in body.split("\n") if line.strip()]
        return record_keys if record_keys and None not in record_keys else None

    bodies = make_corrupted_texts(
        [
            *VALID_JSON_TEXTS,
            '{"a": NaN, "b": "NaN"}\r\n\n{"c": 1}\n',
            '{\n "a": [\n{},\n{}\n]\n}',
        ],
        20_000,
    )
    keys_expr = (
        f"transform({parse_records('text')}, record -> sort_array(map_keys(record)))"
    )
    for body, actual in zip(bodies, evaluate(spark, keys_expr, bodies)):
        assert actual == parse_keys_per_record(body), body


def test_large_documents_are_not_truncated(spark):
    long_text = 'say "hi": \\ 📦 ' * 50_000
    wide_record = {f"field{i}": i + 0.5 for i in range(20_000)}
    assert_round_trip(
        spark,
        [
            json.dumps(value)
            for value in (
                {"a": long_text},
                {"a": [long_text, 1.0e-9]},
                wide_record,
                {"a": [True] * 50_000},
            )
        ],
    )


def test_nan_is_null_in_events(spark):
    values = ["NaN", '"NaN"', r'"\u004eaN"', '"nan"', '" NaN"', '[NaN, "NaN"]']
    assert apply_reader(spark, plain_text, values) == [
        None,
        None,
        None,
        "nan",
        " NaN",
        '[null,"NaN"]',
    ]


READER_CASES = {
    "type": (
        json_type,
        {
            '"1"': "string",
            '""': "string",
            "-1": "number",
            "false": "boolean",
            "null": "null",
            "[]": "array",
            "{}": "object",
        },
    ),
    "text": (
        as_text,
        {
            '" a "': " a ",
            '""': "",
            "-12": "-12",
            "1" * 50: "1" * 50,
            "1.0": None,
            "1e2": None,
            "true": None,
        },
    ),
    "money": (
        lambda value: as_number(value, MONEY),
        {
            "1.005": Decimal("1.01"),
            '"-1.005"': Decimal("-1.01"),
            "1.00499999999999999999999999999999999999999999": Decimal("1.00"),
            "25e-1": Decimal("2.50"),
            "9999999999999999.994": Decimal("9999999999999999.99"),
            "1e-999999999": Decimal(0),
            "0e999999999": Decimal(0),
            **dict.fromkeys(
                [
                    "9999999999999999.995",
                    "1e999999999",
                    '" 1"',
                    '"+1"',
                    '"1."',
                    '"01"',
                    '"12,50"',
                    '""',
                    "true",
                ]
            ),
        },
    ),
    "count": (
        lambda value: as_number(value, COUNT),
        {"2.5": 3, '"-2.5"': -3, "2147483647.4": 2**31 - 1, "2147483647.5": None},
    ),
    "utc time": (
        as_utc_time,
        {
            '"2025-01-01T10:00:00+02:00"': datetime(2025, 1, 1, 8),
            '"2024-02-29 23:59:59.5-00:30"': datetime(2024, 3, 1, 0, 29, 59, 500_000),
            '"2025-01-01T10:00:00Z"': datetime(2025, 1, 1, 10),
            **dict.fromkeys(
                [
                    '"2025-02-29T10:00:00"',
                    '"2025-01-01T24:00:00"',
                    '"2025-01-01T10:00:00.1234567"',
                ]
            ),
            **dict.fromkeys(
                [
                    '"2025-01-01"',
                    r'"2025-01-01T10:00:00\n"',
                    '"2025-01-01T10:00:00+0200"',
                    "20250101",
                ]
            ),
        },
    ),
    "wall time": (
        as_wall_time,
        {'"2025-01-01T10:00:00+02:00"': datetime(2025, 1, 1, 10), '"unknown"': None},
    ),
    "flag": (
        as_flag,
        {
            **dict.fromkeys(["true", "1", '"ON"', '" tR "', '"y"'], True),
            **dict.fromkeys(
                ["false", "1.0", "null", '""', '"o"', '"truer"', "[true]"], False
            ),
        },
    ),
}


@pytest.mark.parametrize("name", READER_CASES)
def test_typed_readers(spark, name):
    reader, expected = READER_CASES[name]
    assert dict(zip(expected, apply_reader(spark, reader, list(expected)))) == expected


def test_identity_compares_numbers_by_value(spark):
    assert (
        len(set(apply_reader(spark, value_identity, ["10", "10.00", "1e1", "0.1E2"])))
        == 1
    )
    distinct_values = [
        "10",
        '"10"',
        "1",
        "-10",
        "true",
        '"true"',
        "1161079623309639151260",
        "1161079623309639151261",
    ]
    assert len(set(apply_reader(spark, value_identity, distinct_values))) == len(
        distinct_values
    )
