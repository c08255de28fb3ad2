"""Tests for the corpus jobs: parity with their SQL definitions, and the CLI."""

import pytest

from recordlens.cli import collect_jobs
from recordlens.definitions import is_defined
from recordlens.llm import jobs
from recordlens.llm.__main__ import main
from recordlens.sources.outputs import Outputs
from tests.support import assert_same_rows, run_sql_definition

JOBS = collect_jobs(jobs)


@pytest.mark.parametrize("name", list(filter(is_defined, JOBS)))
def test_job_matches_sql_definition(spark, sample, name):
    actual = JOBS[name](spark, sample).toArrow()
    expected = run_sql_definition(name, sample)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", JOBS)
def test_job_help_has_returns_section(capsys, name):
    with pytest.raises(SystemExit):
        main([name, "--help"])
    assert "Returns:" in capsys.readouterr().out


def test_cli_writes_job_result(spark, small_sample, tmp_path):
    main(["scan_personal_data", small_sample, str(tmp_path)])
    output_df = spark.read.parquet(
        Outputs(spark, tmp_path).current_path("results/scan_personal_data")
    )
    assert_same_rows(output_df, jobs.scan_personal_data(spark, small_sample))
