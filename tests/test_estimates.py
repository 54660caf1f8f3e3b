"""Test that approximate aggregations match the exact results within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from moraine.plans import estimates
from tests.support import at_minute, make_event_files, query, write_tables


@pytest.fixture(params=["larger_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(actual_df, exact_rows):
    approx_counts = {tuple(row[:3]): row[3] for row in actual_df.collect()}
    assert set(approx_counts) == {row[:3] for row in exact_rows}
    assert all(
        abs(approx_counts[row[:3]] - row[3]) <= max(2, 0.05 * row[3])
        for row in exact_rows
    )


def assert_close_quantiles(actual_df, exact_rows, probabilities):
    values_by_key = {row[:-1]: sorted(row[-1]) for row in exact_rows}
    rows = actual_df.collect()
    assert len(rows) == len(values_by_key)
    for *key, count, low, middle, high, max_value in rows:
        values = values_by_key[tuple(key)]
        assert (count, max_value) == (len(values), values[-1])
        tolerance = 0.005 * count + 1
        for p, estimate in zip(probabilities, (low, middle, high)):
            assert estimate in values
            assert (
                bisect_left(values, estimate) + 1 - tolerance
                <= p * count
                <= bisect_right(values, estimate) + tolerance
            )


def test_distinct_keys(spark, data_dir):
    exact_sql = """SELECT entity, landed_at::DATE AS day, count(*), count(DISTINCT record_key) FROM {{ checked_events }}
               WHERE reason IS NULL GROUP BY entity, ROLLUP (day)"""
    assert_close_counts(
        estimates.approx_distinct_keys(spark, data_dir), query(data_dir, exact_sql)[1]
    )


def test_rescued_cardinality(spark, data_dir):
    exact_sql = """SELECT entity, field, count(*), count(DISTINCT (json_type, text)) FROM {{ rescued_values }}
               WHERE json_type IN ('string', 'number', 'boolean') GROUP BY ALL"""
    assert_close_counts(
        estimates.approx_rescued_cardinality(spark, data_dir),
        query(data_dir, exact_sql)[1],
    )


def test_order_value_quantiles(spark, data_dir):
    exact_rows = query(
        data_dir,
        "SELECT customer_state, list(total_value) FROM {{ silver_cleaned_orders }} GROUP BY ALL",
    )[1]
    assert_close_quantiles(
        estimates.approx_order_value_quantiles(spark, data_dir),
        exact_rows,
        (0.5, 0.9, 0.99),
    )


def test_large_order_values_preserve_decimal_precision(spark, tmp_path):
    ingest_metadata = (None, None, "{}", at_minute(0), 1)
    prices = {"a": "9999999999999998.99", "b": "9999999999999999.01", "c": "0.01"}
    data_dir = write_tables(
        tmp_path,
        bronze_orders=[(key, None, None, *ingest_metadata) for key in prices],
        bronze_items=[
            (key, key, price, None, *ingest_metadata) for key, price in prices.items()
        ],
    )
    test_order_value_quantiles(spark, data_dir)


def test_ingest_lag_quantiles(spark, data_dir):
    exact_sql = """SELECT entity, _ingested_at::DATE, list(date_sub('millisecond', emitted_at, _ingested_at))
               FROM {{ bronze_rows }} WHERE emitted_at IS NOT NULL GROUP BY ALL"""
    assert_close_quantiles(
        estimates.approx_ingest_lag_quantiles(spark, data_dir),
        query(data_dir, exact_sql)[1],
        (0.5, 0.95, 0.99),
    )


def test_hot_references_when_cardinality_exceeds_tracking_limit(spark, tmp_path):
    mention_counts = Counter(
        {"": 20_000, "warm": 75, "cold": 30, **{f"o{i}": 1 for i in range(50_000)}}
    )
    payloads = [
        {"order_id": key, "customer_id": "guest" if key == "warm" else None}
        for key in mention_counts.elements()
    ]
    data_dir = write_tables(
        tmp_path,
        event_files=make_event_files(*(("orders", payload) for payload in payloads)),
    )

    actual = {
        (row.field, row.id_value): row
        for row in estimates.approx_hot_references(spark, data_dir).collect()
    }
    assert actual.pop(("customer_id", "guest"))[2:] == (75, 75)
    assert {key for _, key in actual} == {"", "warm"}
    for row in actual.values():
        assert row.mention_total == len(payloads)
        assert abs(row.mentions - mention_counts[row.id_value]) <= 0.0005 * len(
            payloads
        )
