"""Check that streaming results do not depend on arrival order, batch boundaries or restarts."""

import random

import pytest

from recordlens.streaming import jobs
from recordlens.streaming.sinks import Pace
from tests.awkward import make_edge_case_tables
from tests.support import add_rows, assert_same_rows, run_sql_definition, make_inputs


def delete_last_commits(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash just after the batch was written."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_sheet_intake, "ad_lines"),
        (jobs.stream_ads_per_town, "ads"),
        (jobs.stream_top_title_per_town, "ads"),
        (jobs.stream_listing_points, "listings"),
        (jobs.stream_geocoder_outcomes, "geocoder_replies"),
    ],
)
def test_stream_handles_out_of_order_data_and_replay_after_crash(
    spark, tmp_path, job, table
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    tables = make_edge_case_tables(seed=3)
    incoming_rows = tables.pop(table)
    random.Random(1).shuffle(incoming_rows)
    data_dir = make_inputs(input_dir, **tables)

    for file_indices in ([0, 1], [2, 3, 4]):
        for file_index in file_indices:
            add_rows(input_dir, table, incoming_rows[file_index::5])
        result_df = job(spark, data_dir, output_dir, pace=Pace(files_per_batch=2))
        assert_same_rows(result_df, run_sql_definition(job.__name__, data_dir))
        delete_last_commits(output_dir)


def test_multiple_batches_persist_one_copy_of_totals_and_a_state_changelog(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    data_dir = make_inputs(input_dir)
    for row_id in range(4):
        add_rows(input_dir, "ads", [{"row_id": row_id, "city": "Aton", "state": "MA"}])
    jobs.stream_ads_per_town(
        spark.newSession(), data_dir, output_dir, pace=Pace(files_per_batch=1)
    )
    assert [file.parents[1].name for file in output_dir.rglob("_SUCCESS")] == [
        "town_ad_totals"
    ]
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/town_ad_totals").select("number"), [[4]]
    )
    assert list(output_dir.glob("checkpoints/*/state/**/*.changelog"))


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (jobs.stream_ads_per_town, "town_ad_totals"),
        (jobs.stream_top_title_per_town, "town_leaders"),
    ],
)
def test_batch_overwrites_only_the_affected_partition(spark, tmp_path, job, name):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    ads = [
        {"row_id": n, "city": f"T{n}", "state": "MA", "job_title": "Tailor"}
        for n in range(99)
    ]
    job(spark, make_inputs(input_dir, ads=ads), output_dir)
    files_before = set(output_dir.glob(f"{name}/*/*.parquet"))
    add_rows(input_dir, "ads", [{**ads[0], "row_id": 99}])
    job(spark, str(input_dir), output_dir)
    files_after = set(output_dir.glob(f"{name}/*/*.parquet"))
    assert (
        len(files_before) == len(files_after) == 8
        and len(files_after - files_before) == 1
    )
    assert spark.read.parquet(f"{output_dir}/{name}").count() == 99
