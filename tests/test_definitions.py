"""Test that every job with an SQL definition returns the same result as that definition."""

import pytest

from recordlens.cli import find_jobs
from recordlens.definitions import is_defined
from recordlens.session import session_settings
from tests.support import assert_same_rows, run_sql_definition

JOBS = {name: job for name, job in find_jobs().items() if is_defined(name)}


def check(spark, job_name, input_dir):
    actual = JOBS[job_name](spark, input_dir).toArrow()
    expected = run_sql_definition(job_name, input_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    return actual.num_rows


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_sample(spark, sample, name):
    assert check(spark, name, sample) > 0


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_edge_cases_across_many_partitions(spark, awkward, name):
    # This time zone skipped 31 December 1844 and had a fractional-hour UTC offset at the time.
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Manila"}):
        assert check(spark, name, awkward) > 0


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_empty_tables(spark, empty, name):
    check(spark, name, empty)
