"""Safe casts from JSON values to SQL types. A value that cannot be cast becomes null and never fails a job."""

from __future__ import annotations

from moraine.functions.json_values import NUMBER, bind_variable
from moraine.model import COUNT, TEXT, TIME, Field

# Strings parsed as true, ignoring case and surrounding spaces.
TRUTHY_STRINGS = ("on", "1", "t", "tr", "tru", "true", "y", "ye", "yes")

_LOCAL_TIMESTAMP = r"(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_UTC_OFFSET = r"Z|[+-](?:[01]\d|2[0-3]):[0-5]\d"

# Rescaling a number with an extreme exponent would stall a task, so detect these by regex before casting.
_ZERO_OR_UNDERFLOW = r"^ ?-?0(?:\.0++)?[eE]|[eE]-0*+[1-9]\d{4}"
_EXPONENT_OVERFLOW = r"[eE]\+?0*+[1-9]\d{4}"


def as_text(value: str) -> str:
    """Return a string's content or an integer's digits; null for any other value."""
    return (
        f"CASE WHEN startswith({value}, ' ') THEN substr({value}, 2) "
        rf"WHEN {value} RLIKE r'^-?\d++\z' THEN {value} END"
    )


def as_number(value: str, sql_type: str) -> str:
    """Cast a quoted or unquoted number to a decimal type or ``int``, rounding half away from zero."""
    if sql_type == COUNT:
        return f"try_cast({as_number(value, 'decimal(10,0)')} AS int)"
    has_exponent = "(contains(held, 'e') OR contains(held, 'E'))"
    numeric_text = (
        f"CASE WHEN NOT startswith(held, ' ') AND NOT {has_exponent} THEN held "
        rf"WHEN held NOT RLIKE r'^ ?{NUMBER}\z' THEN NULL "
        f"WHEN held RLIKE r'{_ZERO_OR_UNDERFLOW}' THEN '0' WHEN held NOT RLIKE r'{_EXPONENT_OVERFLOW}' THEN held END"
    )
    return f"IF({value} IS NULL, NULL, try_cast({bind_variable('held', value, numeric_text)} AS {sql_type}))"


def as_wall_time(value: str) -> str:
    """Parse an ISO 8601 timestamp as local wall-clock time, ignoring any UTC offset."""
    return rf"try_cast(regexp_extract({value}, r'^ ({_LOCAL_TIMESTAMP})(?:{_UTC_OFFSET})?\z', 1) AS timestamp_ntz)"


def as_utc_time(value: str) -> str:
    """Parse an ISO 8601 timestamp to UTC, regardless of the session time zone. A missing offset means UTC."""
    sign = f"CASE substr({value}, -6, 1) WHEN '+' THEN 1 WHEN '-' THEN -1 END"
    minutes = f"try_cast(substr({value}, -5, 2) AS int) * 60 + try_cast(substr({value}, -2) AS int)"
    offset_minutes = (
        f"IF(endswith({value}, '+00:00'), 0, coalesce({sign} * ({minutes}), 0))"
    )
    return f"({as_wall_time(value)} - {offset_minutes} * INTERVAL 1 MINUTE)"


def as_flag(value: str) -> str:
    """Check whether a value matches one of ``TRUTHY_STRINGS``. The result is never null."""
    return rf"coalesce({value} RLIKE r'(?i)^ *+(?:{'|'.join(TRUTHY_STRINGS)}) *+\z', false)"


def as_field(field: Field, value: str) -> str:
    """Cast a value to a field's declared type. Length is not validated here."""
    if field.type == TEXT:
        return as_text(value)
    if field.type == TIME:
        return as_utc_time(value)
    return as_number(value, field.type)


def value_identity(value: str) -> str:
    """Hash a scalar for equality checks. Numbers compare by numeric value and never equal a string."""
    significant_digits = f"btrim(regexp_replace({value}, r'[eE].*|[-.]', ''), '0')"
    double_value = f"try_cast({value} AS double)"
    return rf"IF({value} RLIKE r'^[-\d]', xxhash64({significant_digits}, {double_value}), xxhash64({value}))"
