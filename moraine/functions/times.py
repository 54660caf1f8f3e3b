"""Arithmetic on timezone-naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, expr


def utc_now() -> datetime:
    """Return the current UTC time, timezone-naive like every timestamp in the lakehouse."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. ``F.lit`` would interpret the value in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def minutes_interval(minutes: int) -> Column:
    """Return an interval of the given number of minutes."""
    return expr(f"INTERVAL {minutes} MINUTES")


def calendar_date(ts_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(ts_col).cast("date")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return ``end_col - start_col`` in whole seconds, truncated toward zero."""
    return (col(end_col) - col(start_col)).cast("bigint")


def millis_between(start_col: str, end_col: str) -> Column:
    """Return ``end_col - start_col`` in whole milliseconds, truncated toward zero."""
    return ((col(end_col) - col(start_col)).cast("decimal(20,6)") * 1000).cast("bigint")


def time_bucket_start(ts_col: str, bucket_minutes: int) -> Column:
    """Floor a timestamp to the start of its time bucket. ``bucket_minutes`` must divide 60 evenly."""
    return expr(
        f"{ts_col} - make_dt_interval(0, 0, minute({ts_col}) % {bucket_minutes}, extract(SECOND FROM {ts_col}))"
    )
