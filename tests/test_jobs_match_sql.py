"""Check that every job with a SQL equivalent matches DuckDB exactly on edge-case data."""

import importlib
import importlib.util

import pytest

from starsift.__main__ import find_jobs
from tests.support import assert_same_rows, run_sql


def find_jobs_with_sql():
    """Yield each batch job with its SQL, the constant named after it in the sibling ``_sql`` module."""
    for name, job in find_jobs().items():
        if job.__module__.startswith("starsift.plans.") and importlib.util.find_spec(
            f"{job.__module__}_sql"
        ):
            statement = getattr(
                importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
            )
            if statement:
                yield pytest.param(job, statement, id=name)


@pytest.mark.parametrize(("job", "statement"), list(find_jobs_with_sql()))
def test_job_matches_reference_sql(spark, odd_shop, job, statement):
    expected = run_sql(odd_shop, statement)
    assert expected.num_rows
    assert_same_rows(job(spark, odd_shop), expected)
