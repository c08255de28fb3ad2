"""Test how many times end-to-end runs scan their input tables. All test data is synthetic."""

from dataclasses import replace
from unittest.mock import Mock

import pytest

from recordlens.operators.jitter import COPIES
from recordlens.plans.charts import jobs as charts
from recordlens.plans.inputs import Inputs
from recordlens.plans.lives import measures
from recordlens.plans.lives.jobs import ad_or_marriage_first, age_summary
from recordlens.plans.maps.points import AD_POINTS, PERSON_POINTS, POINT_LAYERS
from recordlens.plans.reports import steps
from recordlens.plans.reports.editions import publish_and_compare
from recordlens.plans.reports.jobs import (
    clean_and_publish,
    slide_report,
    update_and_republish,
)
from recordlens.plans.reports.steps import ReportRun
from recordlens.plans.towns.counts import count_ads_by_town_key
from recordlens.plans.towns.trades import add_title_counts, count_titles
from recordlens.settings import DEFAULT_STUDY
from recordlens.sources.outputs import Outputs
from tests.layers import square, town
from tests.support import assert_same_rows, read_input_rows, make_inputs, parse_utc


@pytest.fixture
def inputs(tmp_path):
    """Create input tables with null keys, duplicate rows and IDs, and inconsistent town names."""
    location = {"city": "Quillbury", "state": "MA"}
    ads = [
        *[
            {
                "name": "Ada",
                "job_title": "milliner; Tailor",
                "address": "1 Mill St",
                **location,
            }
        ]
        * 6,
        {"job_title": "Tailor; ; Tailor", "city": " quillbury", "state": "MA\t"},
        {"job_title": "Milliner", "city": "Fennelburgh", "state": "MA"},
        {"city": "Fennelburg", "state": "MA"},
        {"job_title": "NA", "city": "Tarnhill", "state": "MA"},
        {"city": "TARNHILL", "state": "MA"},
        {"job_title": "Milliner", "state": "MA", "year": None},
        {"job_title": "Tailoress", "city": "Quillbury"},
    ]
    csv_line = "New,Hatter,2 Mill St,Quillbury,MA,,,,,,1845,,,"
    body = '{"status": "OK", "results": [{"geometry": {"location": {"lng": -70, "lat": 41}}}]}'
    response = {
        "reply_id": 1,
        "fetched_at": parse_utc("2024-03-01T00:00:00"),
        "body": body,
    }
    town_names = ["QUILLBURY", "FENNELBURG", "TARNHILL", "EMPTY"]
    return make_inputs(
        tmp_path / "in",
        ads=[
            {"row_id": n // 2, "year": 1840 + n % 2, **ad} for n, ad in enumerate(ads)
        ],
        ad_lines=[{"file_name": "a.csv", "line_no": 2, "line_text": csv_line}] * 2,
        listings=[
            {"name": 'E "Z",\nHem', "street_address": "1 Mill St", **location},
            {"name": "B"},
            {},
        ]
        * 2,
        people=[
            *[{"row_id": 1, "name": "Ada", "ad_id": "x", **location}] * 2,
            {"row_id": 2, "ad_id": "x", "state": "VT"},
            {"row_id": 3, **location},
        ],
        ad_links=[
            {"ad_id": "x", "ad_link": "x.png"},
            {"ad_id": "x"},
            {"ad_link": "y.png"},
        ]
        * 2,
        towns=[town(name, [square(x, 0, 1)]) for x, name in enumerate(town_names)],
        gazetteer=[
            {"address": "Quillbury, MA", "lon": -71.0, "lat": 42.0},
            {"address": "1 Mill St, Quillbury, MA", "lon": -71.1, "lat": 42.0},
            {"lon": 1.0, "lat": 1.0},
        ],
        geocoder_replies=[{"address": "quillbury, ma", **response}] * 2,
    )


@pytest.fixture
def passes(inputs, count_reads):
    """Return a function that reports how many times an input table has been scanned so far."""
    read_counters = {
        table: count_reads(table) for table in ("ads", "people", "listings", "ad_links")
    }
    return lambda table: read_counters[table].value / len(
        read_input_rows(inputs, table)
    )


def test_edition_comparison_does_not_rescan_inputs_or_point_files(
    spark, inputs, passes, tmp_path
):
    report = update_and_republish(spark, inputs, tmp_path / "out")
    changes = report.collect()
    assert_same_rows(
        changes,
        [
            ("ads_per_town", 4, 0, 1, 1),
            ("top_title_per_town", 4, 0, 0, 2),
            ("listing_points", 11, 1, 0, 3),
            ("ad_points", 11, 1, 7, 3),
            ("person_points", 6, 0, 4, 2),
        ],
    )
    counts = {row.output: (row.row_count, row.missing) for row in changes}
    for layer in POINT_LAYERS:
        points = (
            Outputs(spark, tmp_path / "out")
            .read_csv(layer.name, layer.schema)
            .collect()
        )
        assert counts[layer.name] == (
            len(points),
            sum(point.lon is None for point in points),
        )

    assert (passes("people"), passes("ad_links"), passes("listings")) == (1, 1, 1)
    # Two scans each for unused IDs and the state map; one each for places and streets.
    assert passes("ads") == 6
    assert not [file for file in report.inputFiles() if "_points/" in file]


def test_incremental_edition_matches_full_recompute(spark, inputs, tmp_path):
    original = Inputs(spark, inputs)
    ads = original.read("ads")
    towns = original.read("towns")
    updated = Inputs(
        spark, inputs, ads.union(ads.replace({"Ada": "Eve", "Tarnhill": "Empty"}))
    )
    incremental = Outputs(spark, tmp_path / "in_turn")
    recomputed = Outputs(spark, tmp_path / "anew")
    publish_and_compare(
        *[
            ReportRun(source, incremental, DEFAULT_STUDY)
            for source in (original, updated)
        ],
        towns,
    )
    for name in ReportRun(updated, recomputed, DEFAULT_STUDY).map_files(towns):
        assert incremental.manifest(name).rows > 0
        assert incremental.manifest(name).digest == recomputed.manifest(name).digest


def test_incremental_title_counts_match_full_recompute(spark, inputs):
    ads = Inputs(spark, inputs).read("ads")
    new_ads = ads.union(ads.replace({"Tarnhill": "Empty", "Milliner": "Hatter"}))
    merged_counts = add_title_counts(
        count_titles(ads, DEFAULT_STUDY), new_ads, DEFAULT_STUDY
    ).collect()
    assert ("FENNELBURG", "Hatter", 1) in merged_counts
    assert_same_rows(
        merged_counts, count_titles(ads.union(new_ads), DEFAULT_STUDY).collect()
    )


def test_people_are_joined_to_images_once_for_both_editions(
    spark, inputs, tmp_path, monkeypatch
):
    original = Inputs(spark, inputs)
    joined_row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            joined_row_count.add(len(batch))
            yield batch

    people_df, addresses = PERSON_POINTS.contents(original, DEFAULT_STUDY)
    instrumented_contents = (
        people_df.mapInArrow(count_rows, people_df.schema),
        addresses,
    )
    monkeypatch.setattr(
        PERSON_POINTS, "contents", Mock(return_value=instrumented_contents)
    )
    outputs = Outputs(spark, tmp_path / "out")
    updated = Inputs(spark, inputs, original.read("ads"))
    runs = [ReportRun(source, outputs, DEFAULT_STUDY) for source in (original, updated)]
    publish_and_compare(*runs, original.read("towns"))
    assert joined_row_count.value == outputs.manifest("person_points").rows == 6


@pytest.mark.usefixtures("as_if_large")
def test_town_counts_and_state_map_share_one_ads_aggregation(
    spark, inputs, passes, tmp_path
):
    summary = clean_and_publish(spark, inputs, tmp_path / "out").collect()
    assert ("ad_points", 10, 3) in summary
    counts = spark.read.csv(f"{tmp_path}/out/ads_per_town", header=True).drop(
        "geometry"
    )
    assert_same_rows(
        counts,
        [("QUILLBURY", "7"), ("FENNELBURG", "2"), ("TARNHILL", "2"), ("EMPTY", "NA")],
    )
    # One scan each for titles, links, place and title counts, the street map and the state map.
    assert passes("ads") == 5


@pytest.mark.parametrize(
    "spellings", [{}, {"milliner": "Milliner", "Milliner": "Hat; Cap"}]
)
def test_preaggregated_places_match_raw_ads_for_titles_towns_and_addresses(
    spark, inputs, tmp_path, spellings
):
    source = Inputs(spark, inputs)
    study = replace(DEFAULT_STUDY, title_spellings=spellings)
    run = ReportRun(
        source, Outputs(spark, tmp_path / "out"), study
    ).with_counted_places()
    ads, _ = source.state(study)
    assert_same_rows(run.titles, count_titles(ads, study))
    assert_same_rows(
        count_ads_by_town_key(run.places, study, COPIES),
        count_ads_by_town_key(ads, study),
    )
    assert_same_rows(
        AD_POINTS.addresses(source, study, run.places),
        AD_POINTS.addresses(source, study),
    )


@pytest.fixture
def namesakes(tmp_path):
    """Create married people with shared or null names, duplicate rows and IDs, and bad dates."""
    marriage = {"spouse": "Eli", "marriage_date": "3 May 1825"}
    people = [
        *[{"name": "Ada", "birth_date": "1800", "ad_date": "1830", **marriage}] * 2,
        {
            "name": "Ada",
            "birth_date": "1800",
            "spouse": "Abe; Ben",
            "marriage_date": "1821; 1840",
        },
        {
            "name": "Ada",
            "ad_date": "June 1820",
            "spouse": "Cy",
            "marriage_date": "unknown",
        },
        {"name": "Bea", "birth_date": "1805", **marriage},
        {"birth_date": "1790", "ad_date": "1811", **marriage},
        {},
    ]
    return make_inputs(
        tmp_path / "in", people=[{"row_id": 1, **person} for person in people]
    )


@pytest.mark.parametrize("is_common", [False, True])
def test_marriage_charts_use_salted_join_only_for_common_names(
    spark, namesakes, tmp_path, monkeypatch, is_common
):
    jobs = charts.marriage_age_density, ad_or_marriage_first
    expected = {job.__name__: job(spark, namesakes).collect() for job in jobs}
    if is_common:
        common_names_df = spark.createDataFrame(
            [("Ada", 500.0, 500.0)], ["name", "ages", "weddings"]
        )
        monkeypatch.setattr(steps, "common_names", Mock(return_value=common_names_df))
    monkeypatch.setattr(measures, "salted_join", Mock(wraps=measures.salted_join))

    run = ReportRun(
        Inputs(spark, namesakes), Outputs(spark, tmp_path / "out"), DEFAULT_STUDY
    )
    stored = run.age_charts(with_comparison=False)
    for name, rows in expected.items():
        assert_same_rows(stored[name].select(*rows[0].asDict()), rows)
    assert measures.salted_join.called == is_common


@pytest.mark.parametrize("is_common", [False, True])
def test_age_summary_uses_salted_join_only_for_common_names(
    spark, namesakes, tmp_path, monkeypatch, is_common
):
    expected = age_summary(spark, namesakes).collect()
    if is_common:
        common_names_df = spark.createDataFrame(
            [("Ada", 500.0, 500.0)], ["name", "ages", "weddings"]
        )
        monkeypatch.setattr(steps, "common_names", Mock(return_value=common_names_df))
    monkeypatch.setattr(measures, "salted_join", Mock(wraps=measures.salted_join))

    run = ReportRun(
        Inputs(spark, namesakes), Outputs(spark, tmp_path / "out"), DEFAULT_STUDY
    )
    assert None not in expected[0]
    assert_same_rows(run.age_tables()["age_summary"], expected)
    assert measures.salted_join.called == is_common


def test_slide_charts_share_one_ads_aggregation(spark, inputs, passes, tmp_path):
    slide_report(spark, inputs, tmp_path / "out").collect()
    # One scan each for the charts, place and title counts, the street map and the state map.
    assert passes("ads") == 4
    for job in (charts.ad_year_density, charts.title_frequency, charts.title_trends):
        expected_df = job(spark, inputs).dropna()
        stored_df = spark.read.parquet(f"{tmp_path}/out/{job.__name__}")
        assert not stored_df.isEmpty()
        assert_same_rows(stored_df.select(expected_df.columns), expected_df)
