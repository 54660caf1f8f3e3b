"""Exact aggregation of monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from moraine.model import MONEY_TOTAL


def sum_money(amount_col: str, condition: Column | None = None) -> Column:
    """Sum an amount column, optionally filtered by ``condition``. Nulls are ignored, and an empty sum is 0."""
    amount = col(amount_col) if condition is None else when(condition, col(amount_col))
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)
