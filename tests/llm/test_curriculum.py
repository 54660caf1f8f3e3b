import random
import re
from collections import Counter

import numpy as np
import pytest

from moraine.llm import jobs
from moraine.llm.curriculum import expand_to_training_order, plan_curriculum
from moraine.session import overridden
from tests.llm.support import (
    collect_by_doc_id,
    make_document_table,
    documents,
    edge_case_texts,
    write_corpus,
)

SCHEDULE_SCHEMA = "source string, weights array<double>"


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    """Compute targets by repeatedly capping sources that exceed the epoch limit and redistributing the remainder."""
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def test_source_mix_approximates_capped_targets(spark, tmp_path):
    rng = random.Random(0)
    doc_counts = {"B": 300, "a": 4, "b": 45, "c": 60, "é": 90, "😀": 1, None: 70}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    texts = [
        None if source == "😀" else "w\t" * rng.randrange(20) for source in sources
    ]
    data_dir = write_corpus(
        tmp_path, documents=make_document_table(texts, source=sources)
    )
    mix = jobs.source_mix(spark, data_dir)
    rows = collect_by_doc_id(mix)

    sizes, sampled_sizes = Counter(), Counter()
    for doc_id, source in enumerate(sources):
        sizes[source] += len((texts[doc_id] or "").split())
        sampled_sizes[source] += rows[doc_id]["taken"]
    targets = compute_expected_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(doc_counts)}
    )
    assert targets["a"] == 3 * sizes["a"] == sampled_sizes["a"]
    for doc_id, source in enumerate(sources):
        assert rows[doc_id]["source_size"] == sizes[source] and rows[doc_id][
            "target"
        ] == pytest.approx(targets[source])
        assert (
            rows[doc_id]["taken"] <= 3 * rows[doc_id]["size"]
            and abs(sampled_sizes[source] - targets[source]) <= 10
        )
    with overridden(spark, {"spark.sql.shuffle.partitions": "5"}):
        assert collect_by_doc_id(jobs.source_mix(spark, data_dir)) == rows


def test_training_order_follows_schedule(spark, capsys):
    schedule = {
        "rising": [0.0, 2.0],
        "falling": [2.0, 0.0],
        "pausing": [3.0, 0.0, 0.0, 3.0],
        "flat": [1.0],
    }
    sources = [source for source in schedule for _ in range(200)]
    input_df = documents(spark, ["two words"] * len(sources), source=sources)
    ordered_df = expand_to_training_order(
        plan_curriculum(
            input_df, spark.createDataFrame(list(schedule.items()), SCHEDULE_SCHEMA)
        )
    )
    rows = ordered_df.select("source", "position").collect()
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    for source, weights in schedule.items():
        for progress in (0.1, 0.3, 0.5, 0.8, 1.0):
            steps = np.linspace(0, progress, 2001)
            expected_count = 200 * np.trapezoid(
                np.interp(steps, np.linspace(0, 1, len(weights)), weights), steps
            )
            assert sum(
                row.source == source and row.position <= progress for row in rows
            ) == pytest.approx(expected_count, abs=0.6)
    # Disable broadcast joins, or this small input would end up in one partition and skip range partitioning.
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ordered_df.explain()
    plan = capsys.readouterr().out
    assert "rangepartitioning" in plan and not re.search(
        "EvalPython|InPandas|InArrow", plan
    )


def test_handles_edge_case_rows_and_schedules(spark):
    texts = [*edge_case_texts(), "unscheduled", "unwanted"]
    input_df = documents(
        spark,
        texts,
        doc_id=[None] * len(texts),
        source=[None] * len(edge_case_texts()) + ["x", "y"],
    )
    schedule = [
        (None, [1.0]),
        (None, [1.0]),
        ("y", [None, -1.0]),
        ("x", None),
        ("absent", [5.0]),
    ]
    planned = plan_curriculum(
        input_df,
        spark.createDataFrame(schedule, SCHEDULE_SCHEMA),
        budget_share=9,
        max_epochs=2,
    ).collect()
    assert len(planned) == len(texts) and {row.slot for row in planned} == {"extra"}
    assert all(
        len(row.positions) == (2 if row["size"] and row.source is None else 0)
        for row in planned
    )
    assert (
        len(
            {
                position
                for row in planned
                if row.text == "same"
                for position in row.positions
            }
        )
        == 4
    )


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert (
        expand_to_training_order(
            plan_curriculum(empty_df, jobs.build_standard_schedule(empty_df))
        ).collect()
        == []
    )
