"""Tests for republishing the maps and rebuilding map layers from published outputs."""

import csv
import json
from pathlib import Path
from unittest.mock import Mock

import pytest

from recordlens.operators import simplify
from recordlens.plans.reports.jobs import (
    clean_and_publish,
    map_report,
    rebuild_maps,
    slide_report,
    update_and_republish,
)
from tests.layers import square, town
from tests.support import assert_same_rows, make_inputs, to_sorted_tuples, parse_utc


@pytest.fixture
def inputs(tmp_path):
    """Two new ads for one town, plus geocoder replies that update one address and add another."""

    def make_ad_line(line_no, title, city, address="", year="1845"):
        text = f"New,{title},{address},{city},MA,,,,,,{year},,,"
        return {"file_name": "a.csv", "line_no": line_no, "line_text": text}

    def make_reply(reply_id, address, lon):
        body = {
            "status": "OK",
            "results": [{"geometry": {"location": {"lng": lon, "lat": 42}}}],
        }
        metadata = {
            "reply_id": reply_id,
            "fetched_at": parse_utc("2024-03-01T00:00:00"),
        }
        return {**metadata, "address": address, "body": json.dumps(body)}

    location = {"city": "Quillbury", "state": "MA"}
    hatter_line = make_ad_line(2, "Hatter", "Quillbury", "2 Mill St")
    return make_inputs(
        tmp_path / "in",
        ads=[
            {"row_id": 1, "name": "Ada", "job_title": "Tailor", **location},
            {
                "row_id": 2**63 - 1,
                "job_title": "NA; Tailor",
                "city": "Aton",
                "state": "MA",
            },
        ],
        ad_lines=[
            hatter_line,
            hatter_line,
            make_ad_line(3, "Hatter", "Quillbury"),
            make_ad_line(4, "x", "Aton", year="?"),
        ],
        towns=[
            town(name, [square(x, 0, 1)])
            for x, name in enumerate(["ATON", "BE", "QUILLBURY"])
        ],
        listings=[{"name": "Eli", "street_address": "1 Mill St", **location}] * 2,
        people=[{"row_id": 1, "name": "Ada", "ad_id": "x", **location}],
        ad_links=[{"ad_id": "x", "ad_link": "x.png"}],
        gazetteer=[
            {"address": "Quillbury, MA", "lon": -71.0, "lat": 42.0},
            {"address": "1 Mill St, Quillbury, MA", "lon": -71.1, "lat": 42.0},
        ],
        geocoder_replies=[
            make_reply(1, "1 mill st, quillbury, ma", -71.2),
            make_reply(2, "Aton, MA", -72),
            make_reply(3, "Quillbury, MA", -71),
            make_reply(4, "2 Mill St, Quillbury, MA", 999),
        ],
    )


def read_csv_rows(directory):
    texts = [file.read_text(encoding="utf-8") for file in directory.rglob("*.csv")]
    return [row for text in texts for row in csv.DictReader(text.splitlines())]


def test_republish_reports_changes_and_is_idempotent(spark, inputs, tmp_path):
    expected = [
        ("ads_per_town", 3, 0, 1, 1),
        ("top_title_per_town", 3, 0, 1, 1),
        ("listing_points", 3, 1, 2, 1),
        ("ad_points", 4, 2, 1, 0),
        ("person_points", 1, 0, 0, 0),
    ]
    output_dir = tmp_path / "out"
    assert_same_rows(update_and_republish(spark, inputs, output_dir), expected)
    assert not list(output_dir.glob("_*/**/part-*"))
    (output_dir / "ad_points" / "note.txt").write_text("mine")
    files_before = set(filter(Path.is_file, output_dir.rglob("*")))
    assert_same_rows(update_and_republish(spark, inputs, output_dir), expected)
    assert not list(output_dir.glob("_*/**/part-*"))
    assert set(filter(Path.is_file, output_dir.rglob("*"))) == files_before

    assert [len(read_csv_rows(output_dir / name)) for name, *_ in expected] == [
        3,
        3,
        3,
        4,
        1,
    ]
    assert len({row["row_id"] for row in read_csv_rows(output_dir / "ad_points")}) == 4
    for rejected_table in ("rejected_lines", "rejected_replies"):
        assert spark.read.parquet(f"{output_dir}/{rejected_table}").count() == 1


def test_republish_simplifies_towns_once_for_both_versions(
    spark, inputs, tmp_path, monkeypatch
):
    monkeypatch.setattr(simplify, "layer_borders", Mock(wraps=simplify.layer_borders))
    update_and_republish(spark, inputs, tmp_path / "out")
    assert simplify.layer_borders.call_count == 1
    geometries = [
        row["geometry"]
        for row in read_csv_rows(tmp_path / "out" / "top_title_per_town")
    ]
    assert len(set(geometries)) == 3 and all(
        wkt.startswith("MULTIPOLYGON (((") for wkt in geometries
    )


def test_top_title_matching_null_marker_is_not_counted_as_missing(spark, inputs):
    assert ("top_title_per_town", 3, 1) in to_sorted_tuples(
        clean_and_publish(spark, inputs)
    )


def test_slide_report_writes_all_markers_with_zstd_compression(spark, inputs, tmp_path):
    row_counts = {
        row.figure: row.row_count
        for row in slide_report(spark, inputs, tmp_path).collect()
    }
    for name, expected_count in {
        "listing_markers": 2,
        "ad_markers": 1,
        "person_markers": 1,
    }.items():
        assert row_counts[name] == expected_count
        assert {file.suffixes[-2] for file in (tmp_path / name).glob("part-*")} == {
            ".zstd"
        }


def test_rebuild_counts_new_ads_and_preserves_published_markers(
    spark, inputs, tmp_path
):
    published_dir = tmp_path / "published"
    rebuilt_dir = tmp_path / "rebuilt"
    with pytest.raises(FileNotFoundError, match="listing_points"):
        rebuild_maps(spark, inputs, rebuilt_dir, published_dir)
    assert not rebuilt_dir.exists()

    def read_published_files():
        return {
            file: file.read_bytes()
            for file in published_dir.rglob("*")
            if file.is_file()
        }

    map_report(spark, inputs, published_dir)
    files_before = read_published_files()
    features_df = rebuild_maps(spark, inputs, rebuilt_dir, published_dir)
    assert_same_rows(
        features_df.filter("lon IS NULL").select("layer", "label", "color", "shade"),
        [
            ("ads_choropleth", "ATON", "gradient", 0.0),
            ("ads_choropleth", "BE", "white", None),
            ("ads_choropleth", "QUILLBURY", "gradient", 1.0),
            *[
                ("title_choropleth", name, "white", None)
                for name in ("ATON", "BE", "QUILLBURY")
            ],
        ],
    )
    popup_columns = {"listing": "popup", "ad": "ma_popup", "person": "genealogy_popup"}
    expected_markers = [
        (f"{entity}_markers", row[popup_column], float(row["lon"]), float(row["lat"]))
        for entity, popup_column in popup_columns.items()
        for row in read_csv_rows(published_dir / f"{entity}_points")
        if row["lon"] != "NA"
    ]
    actual_markers = (
        features_df.dropna(subset="lon")
        .select("layer", "label", "lon", "lat")
        .collect()
    )
    assert len(expected_markers) == 4 and sorted(actual_markers) == sorted(
        expected_markers
    )
    assert read_published_files() == files_before
