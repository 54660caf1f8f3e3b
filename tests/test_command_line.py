"""Tests for running jobs from the command line with job-specific options."""

from __future__ import annotations

from pathlib import Path

from moraine.__main__ import main
from moraine.jobs import find_jobs


def test_batch_job_accepts_typed_options(spark, sample_dir, output_dir):
    main(
        [
            "history_order_sample",
            sample_dir,
            "--size",
            "3",
            "--seed",
            "7",
            "--save-to",
            output_dir,
        ]
    )
    assert spark.read.parquet(output_dir).count() == 3


def test_streaming_job_accepts_max_files_per_batch(spark, odd_dir, output_dir, capsys):
    main(
        [
            "stream_new_field_alerts",
            odd_dir,
            "--output-dir",
            output_dir,
            "--max-files-per-batch",
            "1",
        ]
    )
    assert "city_name" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in find_jobs() if f"`{name}`" not in readme] == []
