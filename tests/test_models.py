"""Tests for the ML jobs, using held-out accuracy and synthetic cases with known outcomes."""

from __future__ import annotations

import random
from decimal import Decimal
from statistics import mean, median

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from moraine.plans.anomalies import state_anomaly_scores
from moraine.plans.matching import renamed_field_matching
from moraine.plans.models import (
    burst_order_classifier,
    freight_imputation,
    score_bursts,
)
from moraine.sources.lakehouse import Lakehouse
from tests.odd_rows import item
from tests.support import (
    assert_same_rows,
    at_minute,
    make_event_files,
    query,
    write_tables,
)


def loaded(minute=0, rescued_data="{}"):
    return (at_minute(minute), 1, rescued_data, at_minute(minute), 1)


def area_under_roc(labelled_scores):
    positives, negatives = (
        [score for label, score in labelled_scores if label == target]
        for target in (True, False)
    )
    return mean(
        (positive > negative) + (positive == negative) / 2
        for positive in positives
        for negative in negatives
    )


def test_burst_classifier_meets_auc_threshold_on_held_out_orders(
    spark, larger_sample_dir, output_dir
):
    scores = burst_order_classifier(spark, larger_sample_dir, output_dir).collect()
    labels = query(
        larger_sample_dir,
        "SELECT order_id, is_burst_event FROM {{ silver_cleaned_orders }} WHERE item_count > 0",
    )[1]
    assert_same_rows([row[:2] for row in scores], labels)
    auc = area_under_roc([row[1:] for row in scores])
    assert auc >= 0.85

    lake = Lakehouse(spark, larger_sample_dir, output_dir)
    assert lake.read("burst_model_quality").first().area_under_roc == pytest.approx(
        auc, abs=0.005
    )
    inference_scores = dict(score_bursts(lake, lake.bronze()).collect())
    assert (
        area_under_roc(
            [(label, inference_scores[order_id]) for order_id, label in labels]
        )
        >= 0.85
    )
    assert_same_rows(burst_order_classifier(spark, larger_sample_dir), scores)


def test_freight_predictions_outperform_median_baseline(
    spark, larger_sample_dir, output_dir
):
    items = freight_imputation(spark, larger_sample_dir, output_dir).collect()
    labelled_rows = [row for row in items if not row.is_imputed]
    median_freight = median(row.freight_value for row in labelled_rows)
    mae = mean(abs(row.freight_value - row.predicted_freight) for row in labelled_rows)
    assert (
        mae / mean(abs(row.freight_value - median_freight) for row in labelled_rows)
        <= 0.8
    )
    reported_metrics = (
        Lakehouse(spark, None, output_dir).read("freight_model_quality").first()
    )
    assert reported_metrics.mean_absolute_error == round(mae, 6)


def test_predictions_have_no_label_leakage(spark, tmp_path):
    def write_dataset(name, freight, rescued_data):
        items = [
            (
                f"i{n}",
                f"o{n}",
                10 + n,
                5 + n % 7,
                *loaded(0, '{"burst_flag": 1}' if n < 9 else "{}"),
            )
            for n in range(40)
        ]
        orders = [(f"o{n}", None, None, *loaded()) for n in range(41)]
        return write_tables(
            tmp_path / name,
            bronze_orders=orders,
            bronze_items=[
                *items,
                ("i40", "o40", 30, freight, *loaded(0, rescued_data)),
            ],
        )

    baseline_dir = write_dataset("plain", 5, "{}")
    for job, modified_dir, row_filter, column in (
        (
            freight_imputation,
            write_dataset("freight", 40, "{}"),
            "order_item_id = 'i40'",
            "predicted_freight",
        ),
        (
            burst_order_classifier,
            write_dataset("flag", 5, '{"burst_flag": 1}'),
            "order_id = 'o40'",
            "score",
        ),
    ):
        assert (
            job(spark, modified_dir).filter(row_filter).first()[column]
            == job(spark, baseline_dir).filter(row_filter).first()[column]
        )


def test_rows_with_missing_features_are_not_dropped(spark, odd_dir):
    # Observed metrics registered by other jobs in the same session must not break model inference.
    spark.range(1).observe(Observation(), count("*")).collect()
    scores = burst_order_classifier(spark, odd_dir).collect()
    assert len(scores) == 5 and all(0 <= row.score <= 1 for row in scores)

    items = freight_imputation(spark, odd_dir).collect()
    assert len(items) == 8 and all(row.predicted_freight >= 0 for row in items)
    assert all(
        row.filled_freight
        == (row.predicted_freight if row.is_imputed else row.freight_value)
        for row in items
    )


def test_predictions_default_to_zero_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        bronze_orders=[("o", None, None, *loaded())],
        bronze_items=[("i", "o", 9, None, *loaded())],
    )
    assert freight_imputation(spark, data_dir).collect() == [("i", None, True, 0, 0)]
    assert burst_order_classifier(spark, data_dir).collect() == [("o", False, 0)]


def test_anomaly_scores_detect_unflagged_attack_but_not_daily_peak(spark, tmp_path):
    rng = random.Random(5)
    baseline = [
        (day * 24 + hour, rng.randint(50, 150))
        for day in range(30)
        for hour in [3] + [12] * 20
    ]
    attack = [(9 * 24 + 3, rng.randint(10, 30)) for _ in range(15)]
    orders = [
        (f"o{n}", "c", None, *loaded(60 * hour))
        for n, (hour, _) in enumerate(baseline + attack)
    ]
    data_dir = write_tables(
        tmp_path,
        bronze_customers=[("c", "AA", None, *loaded())],
        bronze_orders=[
            *orders,
            ("bare", None, None, *loaded(12 * 60)),
            ("timeless", None, None, None, *loaded()[1:]),
        ],
        bronze_items=[
            (f"i{n}", f"o{n}", price, None, *loaded())
            for n, (_, price) in enumerate(baseline + attack)
        ],
    )
    hourly_scores = state_anomaly_scores(spark, data_dir).collect()
    assert sum(row.order_count for row in hourly_scores) == len(orders) + 1
    assert all(row.anomaly_score is not None for row in hourly_scores)
    (anomaly,) = (row for row in hourly_scores if row.is_anomaly)
    assert (anomaly.customer_state, anomaly.hour_start, anomaly.flagged_orders) == (
        "AA",
        at_minute(60 * (9 * 24 + 3)),
        0,
    )
    assert anomaly.volume_score > 4 and anomaly.value_score < -4


def test_field_matching_proposes_exactly_the_actual_renames(spark, larger_sample_dir):
    proposed_df = renamed_field_matching(spark, larger_sample_dir).filter("is_proposed")
    assert_same_rows(
        proposed_df.select("candidate_field", "declared_field"),
        [
            ("item_price", "price"),
            ("Price", "price"),
            ("city_name", "customer_city"),
            ("installments", "payment_installments"),
        ],
    )


def test_field_matching_disambiguates_simultaneous_renames_by_value(spark, tmp_path):
    rng = random.Random(6)
    amounts = [(rng.randint(100, 900), rng.randint(5, 12)) for _ in range(600)]
    renamed_items = [
        item(
            f"n{n}",
            price=None,
            freight_value=None,
            **{"net.cost": price, "o'freight": freight, "coupon": None, "note": "gift"},
        )
        for n, (price, freight) in enumerate(amounts[:300])
    ]
    existing_items = [
        (f"i{n}", None, *pair, *loaded()) for n, pair in enumerate(amounts[300:])
    ]
    data_dir = write_tables(
        tmp_path,
        event_files=make_event_files(*(("items", body) for body in renamed_items)),
        bronze_items=[
            *existing_items,
            ("drifted", None, None, None, *loaded(0, '{"net.cost": 123}')),
        ],
    )
    proposals = {
        row.candidate_field: row
        for row in renamed_field_matching(spark, data_dir)
        .filter("is_proposed")
        .collect()
    }
    assert {name: row.declared_field for name, row in proposals.items()} == {
        "net.cost": "price",
        "o'freight": "freight_value",
    }
    assert proposals["o'freight"].healing_rule is None

    drifted_df = (
        Lakehouse(spark, data_dir)
        .read("bronze_items")
        .filter("order_item_id = 'drifted'")
    )
    assert drifted_df.selectExpr(proposals["net.cost"].healing_rule).first()[0] == 123


def test_freight_model_is_robust_to_training_outliers(spark, tmp_path):
    inliers = [(f"i{n}", None, 10 + n, 5 + n // 10, *loaded()) for n in range(300)]
    # Simulate data entry errors in 2% of the items.
    outliers = [
        (f"x{n}", None, *((10**15, 5) if n % 2 else (20, 10**15)), *loaded())
        for n in range(6)
    ]
    items = freight_imputation(
        spark, write_tables(tmp_path, bronze_items=inliers + outliers)
    ).collect()
    inlier_rows = [row for row in items if row.order_item_id.startswith("i")]
    median_freight = median(row.freight_value for row in inlier_rows)
    mae = mean(abs(row.freight_value - row.predicted_freight) for row in inlier_rows)
    assert mae <= Decimal("0.8") * mean(
        abs(row.freight_value - median_freight) for row in inlier_rows
    )
