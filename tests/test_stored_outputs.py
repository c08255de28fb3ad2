"""Tests for stored job outputs and idempotent reruns."""

import json
from pathlib import Path

import pytest

from recordlens import Study
from recordlens.plans.geocoding.jobs import gazetteer_upsert
from recordlens.plans.identities.jobs import apply_name_fixes
from recordlens.plans.maps.palettes import Palette
from recordlens.plans.reports.jobs import clean_and_publish, map_report, slide_report
from recordlens.plans.shapes.jobs import load_boundaries
from recordlens.plans.sheets.jobs import load_ad_sheets
from recordlens.plans.towns.jobs import refresh_town_counts
from recordlens.sources.outputs import Outputs
from recordlens.sources.schemas import TABLE_SCHEMAS, SchemaError
from recordlens.sources.tables import read_table
from tests.layers import square, town
from tests.support import (
    add_rows,
    assert_same_rows,
    run_sql_definition,
    frame,
    make_inputs,
    to_sorted_tuples,
    parse_utc,
)


def stored(spark, output_dir, name):
    return spark.read.parquet(Outputs(spark, output_dir).current_path(name))


def read_csv_lines(spark, output_dir, name):
    files = Path(Outputs(spark, output_dir).current_path(name)).glob("*.csv")
    return {
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    }


def test_clean_and_publish_is_idempotent(spark, small_sample, tmp_path):
    output_names = [
        "ads_per_town",
        "top_title_per_town",
        "listing_points",
        "ad_points",
        "person_points",
    ]

    def run_job():
        summary = to_sorted_tuples(clean_and_publish(spark, small_sample, tmp_path))
        return summary, {
            name: read_csv_lines(spark, tmp_path, name) for name in output_names
        }

    first_run = run_job()
    assert run_job() == first_run
    full_lines = first_run[1]["ads_per_town"]
    simplified_lines = first_run[1]["top_title_per_town"]
    assert (
        "city,number,geometry" in full_lines
        and "city,job_title,geometry" in simplified_lines
    )
    assert any(',NA,"MULTIPOLYGON (((' in line for line in full_lines)
    assert sum(map(len, simplified_lines)) < sum(map(len, full_lines)) / 5


def test_clean_and_publish_fails_on_invalid_schema_before_writing(spark, tmp_path):
    for name in TABLE_SCHEMAS.keys() - {"ad_links"}:
        add_rows(tmp_path / "in", name, [])
    frame(spark, "ad_id int", []).write.parquet(f"{tmp_path}/in/ad_links.parquet")
    with pytest.raises(SchemaError, match="ad_links.ad_id"):
        clean_and_publish(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_map_report_writes_geometries_markers_and_bounds(spark, small_sample, tmp_path):
    map_report(spark, small_sample, tmp_path)
    for name in ("ads_choropleth", "title_choropleth"):
        assert (
            stored(spark, tmp_path, name).schema["geometry"]
            == TABLE_SCHEMAS["towns"]["geometry"]
        )
    bounds = stored(spark, tmp_path, "marker_bounds").collect()
    assert len(bounds) == 3
    for bbox in bounds:
        markers_pdf = stored(spark, tmp_path, bbox.layer).toPandas()
        assert {"fill_color", "popup"} <= set(markers_pdf.columns)
        assert bbox.markers == len(markers_pdf)
        assert (bbox.west, bbox.north) == (min(markers_pdf.lon), max(markers_pdf.lat))


def test_slide_report_uses_custom_study_and_palette(spark, tmp_path):
    ads = [
        {"row_id": 1, "city": "Oldburgh", "state": "VT", "job_title": "hatter"},
        {"row_id": 2, "city": "Oldburg", "state": "MA", "job_title": "Tailor"},
    ]
    data_dir = make_inputs(
        tmp_path, ads=ads, towns=[town("OLDBURG", [square(0, 0, 1)])]
    )
    study = Study(
        "VT", town_aliases={"Oldburgh": "Oldburg"}, title_spellings={"hatter": "Hatter"}
    )
    palette = Palette(towns={"Hatter": "teal"}, other_towns="grey", markers={})
    figures_df = slide_report(spark, data_dir, study=study, palette=palette)
    assert ("title_choropleth", 1, "teal") in to_sorted_tuples(figures_df)


def test_load_ad_sheets_quarantines_malformed_lines_with_raw_text(
    spark, sample, tmp_path
):
    lines_df = load_ad_sheets(spark, sample, tmp_path)
    valid_df = lines_df.where("status = 'ok'").drop("status")
    assert_same_rows(stored(spark, tmp_path, "accepted_ads"), valid_df)
    invalid_df = lines_df.where("status <> 'ok'").select(
        "file_name", "line_no", "status"
    )
    raw_df = (
        read_table(spark, sample, "ad_lines")
        .distinct()
        .join(invalid_df, ["file_name", "line_no"])
    )
    assert_same_rows(stored(spark, tmp_path, "rejected_lines"), raw_df)


def test_load_boundaries_quarantines_invalid_features_with_raw_text(
    spark, sample, tmp_path
):
    features_df = load_boundaries(spark, sample, tmp_path)
    accepted_df = stored(spark, tmp_path, "boundaries")
    assert accepted_df.schema["geometry"] == TABLE_SCHEMAS["towns"]["geometry"]
    assert_same_rows(
        accepted_df.select("town", "crs"),
        features_df.where("status = 'ok'").selectExpr("town", "'EPSG:26986'"),
    )
    invalid_df = features_df.where("status <> 'ok'").select("line_id", "status")
    raw_df = read_table(spark, sample, "boundary_lines").join(invalid_df, "line_id")
    assert_same_rows(stored(spark, tmp_path, "rejected_boundaries"), raw_df)


def test_apply_name_fixes_changes_only_name_id(spark, small_sample, tmp_path):
    for _ in range(2):
        fixed_df = apply_name_fixes(spark, small_sample, tmp_path)
        assert_same_rows(fixed_df, run_sql_definition("apply_name_fixes", small_sample))
    expected_df = read_table(spark, small_sample, "ads").drop("name_id")
    assert_same_rows(
        stored(spark, tmp_path, "corrected_ads").select(expected_df.columns),
        expected_df,
    )


def test_refresh_town_counts_deduplicates_lines_across_runs(spark, tmp_path):
    def make_lines(*line_keys):
        text = ",,,Aton,MA" + "," * 9
        return [
            {"file_name": file, "line_no": line, "line_text": text}
            for file, line in line_keys
        ]

    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    make_inputs(
        input_dir,
        ads=[{"row_id": 1, "city": "Aton", "state": "MA"}],
        towns=[town("ATON", [square(0, 0, 1)]), town("BETON", [square(5, 5, 1)])],
        ad_lines=make_lines(("a", 2), ("a", 2), ("a", 3)),
    )
    for incoming_keys, total_added in [
        ([], 2),
        ([], 2),
        ([("a", 3), ("a", 4), ("b", 2)], 4),
    ]:
        add_rows(input_dir, "ad_lines", make_lines(*incoming_keys))
        assert_same_rows(
            refresh_town_counts(spark, str(input_dir), output_dir),
            [("ATON", 1, total_added, total_added + 1), ("BETON", None, 0, None)],
        )


def test_gazetteer_upsert_keeps_latest_valid_reply(spark, tmp_path):
    def make_reply(reply_id, day, address, lon):
        body = {
            "status": "OK",
            "results": [{"geometry": {"location": {"lng": lon, "lat": 0}}}],
        }
        fetched_at = parse_utc(f"2024-03-0{day}T00:00:00")
        values = (reply_id, fetched_at, address, json.dumps(body))
        return dict(zip(TABLE_SCHEMAS["geocoder_replies"].names, values))

    existing_entries = [
        {"address": address, "lon": 1.0, "lat": 0.0} for address in "ab"
    ]
    first_batch = [make_reply(1, 5, "a", 10), make_reply(2, 5, "c", 20)]
    second_batch = [
        make_reply(3, 4, "a", 30),
        make_reply(4, 6, "c", 40),
        make_reply(5, 7, "c", 999),
    ]
    for run_id, replies in enumerate([first_batch, second_batch, second_batch]):
        data_dir = make_inputs(
            tmp_path / str(run_id), gazetteer=existing_entries, geocoder_replies=replies
        )
        merged_df = gazetteer_upsert(spark, data_dir, tmp_path / "out")
    assert_same_rows(
        merged_df.drop("lat"),
        [
            ("A", 10.0, 1, "updated"),
            ("B", 1.0, None, "kept"),
            ("C", 40.0, 4, "inserted"),
        ],
    )
    rejected_df = stored(spark, tmp_path / "out", "rejected_replies")
    assert_same_rows(
        rejected_df.select("reply_id", "body"), [(5, second_batch[-1]["body"])]
    )
