"""Tests that every job with a SQL definition returns the same rows as that definition."""

from __future__ import annotations

import pytest

from moraine.definitions import has_definition
from moraine.jobs import find_jobs
from tests.support import assert_matches_definition, start_checks_concurrently

JOBS = {name: job for name, job in find_jobs().items() if has_definition(name)}


@pytest.fixture(scope="module")
def far_cluster(spark):
    """Return a non-UTC session with auto-broadcast disabled to force shuffled and salted joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="module")
def comparisons(request, spark, far_cluster, sample_dir, odd_dir):
    def check_job(name: str, tables: str) -> None:
        session, data_dir = (
            (spark, sample_dir) if tables == "generated" else (far_cluster, odd_dir)
        )
        assert_matches_definition(JOBS[name](session, data_dir), name, data_dir)

    yield from start_checks_concurrently(request, check_job)


@pytest.mark.parametrize("tables", ["generated", "corner_cases"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(request, comparisons, name, tables):
    comparisons[request.node].result()
