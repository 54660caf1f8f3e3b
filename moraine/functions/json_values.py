"""Lossless parsing and serialization of JSON objects whose keys are not known in advance.

On its own ``from_json`` cannot distinguish ``"12"`` from ``12`` and parses decimals as doubles, while VARIANT
rejects duplicate keys, reorders nested keys and keeps at most 38 digits. So before parsing, every string value
is *marked* with a leading space, and numbers that a double would alter are quoted. An object is then parsed
into a ``map<string,string>`` with values encoded as follows:

=================  ==================================================
JSON               Encoding
=================  ==================================================
``"abc"``          ``' abc'``: a space, then the decoded content
``12.50``          ``'12.50'``: the digits as written
``true``           ``'true'``
``null``           SQL NULL
``[1]``, ``{}``    compact JSON text, with nested markers retained
=================  ==================================================

Only this module and :mod:`moraine.functions.values` depend on the markers.
"""

from __future__ import annotations

# Unbounded quantifiers are possessive to avoid backtracking and stack overflows on long inputs.
NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_CHARS = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_UP_TO_STRING_VALUE = rf'\G((?:[^"]++|"{_CHARS}"\s*+:)*+)'
_UP_TO_NUMBER = rf'\G((?:[^"\d-]++|"{_CHARS}")*+)'
_UP_TO_NAN = rf'\G((?:[^"N]++|"{_CHARS}")*+)'
_KEY_OR_MARKED_VALUE = rf'("{_CHARS}":)|(") ({_CHARS}")|"([^"]*+)"'

# Fast path: nearly all events are *plain*, meaning flat, single-line, free of escaped quotes and possible NaNs,
# and with only integers and short decimals, which Spark's parser preserves exactly.
_PLAIN_STRING = r'"(?!NaN"|N?a?\\u00[46])(?>[^"]*)(?<!\\)"'
_PLAIN_NUMBER = r"-?(?!0\.000)\d{1,7}\.(?:\d{0,7}[1-9]|0)|0|-?[1-9]\d*+"
_PLAIN_OBJECT = rf"^\{{(?:{_PLAIN_STRING}: ?(?:{_PLAIN_STRING}|{_PLAIN_NUMBER}|true|false|null)(?:, ?|\}}\z))++\z"

_STRICT = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def bind_variable(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, so the value is evaluated once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def parse_object(text: str) -> str:
    """Parse ``text`` into a map, or null if it is not exactly one JSON object. Duplicate keys keep the last value."""
    return f"IF({text} RLIKE r'{_PLAIN_OBJECT}', {_parse_simple_object(text)}, {_parse_general_object(text)})"


def parse_records(body: str) -> str:
    """Parse a single JSON object or newline-delimited objects into an array of maps; null if any is invalid.

    Blank lines are skipped. Unquoted NaN is accepted, and NaN fields, quoted or not, become null.
    """
    # Two objects can only be adjacent across a line break in a multi-record body.
    is_ndjson = rf"{body} RLIKE r'\}}[ \t\r]*+\n\s*+\{{'"
    raw_records = rf"IF({is_ndjson}, filter(split({body}, '\n'), line -> line RLIKE r'\S'), array({body}))"
    without_bare_nan = f"transform({raw_records}, text -> regexp_replace(text, r'{_UP_TO_NAN}NaN', '$1null'))"
    members = f"transform_values({_parse_general_object('text')}, (name, held) -> IF(held = ' NaN', NULL, held))"
    records = (
        f"IF({body} RLIKE r'{_PLAIN_OBJECT}', array({_parse_simple_object(body)}), "
        f"transform({without_bare_nan}, text -> {members}))"
    )
    return bind_variable(
        "found", records, "IF(exists(found, record -> record IS NULL), NULL, found)"
    )


def parse_rescued_data() -> str:
    """Parse a Bronze row's ``_rescued_data`` into a map. Parsing is skipped when it is empty, as in most rows."""
    return f"IF(_rescued_data = '{{}}', NULL, {parse_object('_rescued_data')})"


def json_type(value: str) -> str:
    """Return a value's JSON type: 'null', 'string', 'object', 'array', 'boolean' or 'number'."""
    return (
        f"CASE coalesce(substr({value}, 1, 1), 'n') WHEN ' ' THEN 'string' WHEN 'n' THEN 'null' "
        "WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' "
        "ELSE 'number' END"
    )


def plain_text(value: str) -> str:
    """Return a string's content, compact JSON for other values, or null for a JSON null."""
    unmarked = f"regexp_replace({value}, r'{_KEY_OR_MARKED_VALUE}', '$1$2$3$4')"
    return (
        f"CASE WHEN startswith({value}, ' ') THEN substr({value}, 2) "
        f"WHEN substr({value}, 1, 1) IN ('{{', '[') THEN {unmarked} ELSE {value} END"
    )


def to_json_text(value: str) -> str:
    """Serialize a value as compact JSON."""
    quoted = _quote_json_string(f"substr({value}, 2)")
    return (
        f"IF(startswith({value}, ' '), {quoted}, coalesce({plain_text(value)}, 'null'))"
    )


def to_json_object(members: str) -> str:
    """Serialize a map of encoded values as a JSON object."""
    pair = f"concat({_quote_json_string('member.key')}, ':', {to_json_text('member.value')})"
    return f"concat('{{', array_join(transform(map_entries({members}), member -> {pair}), ','), '}}')"


def _parse_simple_object(text: str) -> str:
    # In a plain object every string value follows a colon, so marking needs no regex. If the matched quote
    # closes a string instead, the space inserted after it is insignificant whitespace.
    marked = f"""replace(replace({text}, ': "', ': " '), ':"', ':" ')"""
    return bind_variable(
        "members",
        f"from_json({marked}, 'map<string,string>', {_STRICT})",
        _deduplicate_keys("members"),
    )


def _parse_general_object(text: str) -> str:
    marked = (
        f"""regexp_replace({text}, r'{_UP_TO_STRING_VALUE}"({_CHARS}")', '$1" $2')"""
    )
    quoted = rf"""regexp_replace({marked}, r'{_UP_TO_NUMBER}({NUMBER})(?!\s*+:)', '$1"$2"')"""
    # Spark stops parsing after one value, so append a sentinel object to detect trailing content.
    # The input cannot spoof the sentinel, because the sentinel's value has no marker.
    parsed = f"""from_json(concat('[', {quoted}, ',{{"":""}}]'), 'array<map<string,string>>', {_STRICT})"""
    is_valid = "size(parts) = 2 AND get(parts, 1)[''] = ''"
    return bind_variable(
        "parts", parsed, f"IF({is_valid}, {_deduplicate_keys('parts[0]')}, NULL)"
    )


def _deduplicate_keys(members: str) -> str:
    keys = f"map_keys({members})"
    has_later_duplicate = (
        f"array_contains(slice({keys}, place + 2, size({members})), member.key)"
    )
    deduplicated = f"map_from_entries(filter(map_entries({members}), (member, place) -> NOT {has_later_duplicate}))"
    return (
        f"IF(size(array_distinct({keys})) = size({members}), {members}, {deduplicated})"
    )


def _quote_json_string(text: str) -> str:
    return f"btrim(to_json(array({text})), '[]')"
