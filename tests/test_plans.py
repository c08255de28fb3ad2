"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from recordlens.cli import find_jobs
from recordlens.sources import scratch
from tests.support import read_input_rows, make_inputs

JOBS = find_jobs()


@pytest.fixture
def plan_of(spark, small_sample, capsys):
    def explain(job_name):
        JOBS[job_name](spark, small_sample).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "job_titles",
        "town_listings",
        "parse_partial_dates",
        "lifespans",
        "all_marriages",
        "spouse_date_product",
        "people_date_audit",
        "escaped_popups",
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python", plan_of(name))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("title_choropleth", {"job_title", "city", "state", "town"}),
        ("ages_at_ad", {"name", "birth_date", "ad_date", "ad_id"}),
        ("lifespans", {"row_id", "birth_date", "death_date"}),
        ("geocode_with_fallback", {"row_id", "address", "city", "state", "lon", "lat"}),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan_of(name)))
    assert set(re.findall(r"(\w+):", read_schemas)) == columns


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("ads_choropleth", "StringContains(state,MA)"),
        ("advertisers_per_town_approx", "StringContains(state,MA)"),
        ("town_listings", "StringContains(city,Quillbury)"),
    ],
)
def test_state_and_town_filters_are_pushed_down(plan_of, name, condition):
    assert any(
        condition in filters
        for filters in re.findall(r"PushedFilters: (.*)", plan_of(name))
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "ads_choropleth",
        "first_marriages",
        "marker_tiles",
        "near_miss_name_ids",
        "points_in_towns",
        "title_pairs",
        "title_trends",
        "town_neighbours",
        "unmatched_towns",
    ],
)
def test_jobs_use_equi_joins_without_forced_broadcast(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Broadcast", plan_of(name))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ["listing_points", "spread_listing_points"])
def test_listing_points_scan_each_input_once(spark, small_sample, count_reads, name):
    read_counters = {table: count_reads(table) for table in ("ads", "listings")}
    assert JOBS[name](spark, small_sample).count() > 0
    for table, counter in read_counters.items():
        assert counter.value == len(read_input_rows(small_sample, table))


@pytest.mark.usefixtures("as_if_large")
def test_person_points_scan_each_input_once(spark, small_sample, count_reads):
    read_counters = {table: count_reads(table) for table in ("people", "ad_links")}
    assert JOBS["person_points"](spark, small_sample).count() > 0
    row_counts = {
        table: len(read_input_rows(small_sample, table)) for table in read_counters
    }
    assert {
        table: counter.value for table, counter in read_counters.items()
    } == row_counts


def test_person_points_materialize_few_people_without_images(
    spark, tmp_path, monkeypatch
):
    people = [{"row_id": n, "state": "MA", "ad_id": f"ad {n}"} for n in range(1000)]
    links = [{"ad_id": f"ad {n}", "ad_link": f"{n}.png"} for n in range(0, 1000, 50)]
    stored_tables = []
    original_store = scratch._stored

    def store_spy(df, path):
        stored_tables.append(table := original_store(df, path))
        return table

    monkeypatch.setattr(scratch, "_stored", store_spy)
    points_df = JOBS["person_points"](
        spark, make_inputs(tmp_path, people=people, ad_links=links)
    )
    assert sorted(row.row_id for row in points_df.collect()) == list(range(0, 1000, 50))
    assert (
        20
        <= sum(table.count() for table in stored_tables if "father" in table.columns)
        < 30
    )
