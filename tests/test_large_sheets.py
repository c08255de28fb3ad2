"""Tests for the cleaning job on tables that exceed the size limit for heavy-hitter sketching."""

import pytest

from recordlens.operators import heavy_hitters
from recordlens.plans.reports.jobs import clean_and_publish
from tests.support import make_inputs, to_sorted_tuples


@pytest.mark.usefixtures("as_if_large")
def test_cleaning_job_writes_all_links_when_tables_are_sampled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(heavy_hitters, "_SKETCHED_BYTES", 1000)
    people = [{"row_id": n, "name_id": f"Hem {n}"} for n in range(30)]
    ads = [{"row_id": n, "name_id": f"Hem {n % 20}"} for n in range(200)]
    summary = to_sorted_tuples(
        clean_and_publish(spark, make_inputs(tmp_path, people=people, ads=ads))
    )
    assert len(summary) == 10 and ("linked_records", 210, 10) in summary
