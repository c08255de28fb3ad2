"""Tests for importing researchers' raw files. All file contents are synthetic."""

import json

import pytest
from pyspark.errors import PySparkException

from recordlens.plans.sheets.jobs import import_files
from recordlens.plans.towns.jobs import ads_per_town
from recordlens.sources.schemas import AD_FIELDS
from recordlens.sources.tables import validate_table_schemas, read_table
from tests.support import assert_same_rows

HEADER = ",".join(AD_FIELDS.names).capitalize()
ATON = {
    "properties": {"TOWN": "ATON"},
    "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [0, 1], [0, 0]]]},
}


def sheet(*ads):
    """Return CSV bytes like a spreadsheet export: UTF-8 BOM, CRLF and no trailing newline."""
    lines = [f"{name},,,Aton ,MA,,,,,,{year},,,-" for name, year in ads]
    return "\r\n".join([HEADER, *lines]).encode("utf-8-sig")


def test_imported_tables_are_readable_by_downstream_jobs(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    tables_dir = str(tmp_path / "tables")
    (raw_dir / "ads.csv").mkdir(parents=True)
    (raw_dir / "ads.csv" / "1.csv").write_bytes(sheet(("Zoë", " 1844 ")))
    (raw_dir / "ads.csv" / "2.csv").write_bytes(
        sheet(('"Ada ""Dot"", Hem"', "NA "), ("NA", ""))
    )
    (raw_dir / "towns.geojsonl").write_text(f"{json.dumps(ATON)}\n\n")

    assert_same_rows(
        import_files(spark, str(raw_dir), tables_dir), [("ads", 3), ("towns", 1)]
    )
    validate_table_schemas(spark, tables_dir, "ads", "towns")
    assert_same_rows(
        read_table(spark, tables_dir, "ads").select(
            "row_id", "name", "year", "name_id"
        ),
        [(1, "Zoë", 1844, "-"), (2, 'Ada "Dot", Hem', None, "-"), (3, None, None, "-")],
    )
    assert_same_rows(ads_per_town(spark, tables_dir), [("ATON", 3, 4)])


def test_import_fails_on_invalid_town_geometry(spark, tmp_path):
    (tmp_path / "towns.geojsonl").write_text(json.dumps({**ATON, "geometry": None}))
    with pytest.raises(PySparkException, match="bad_geometry"):
        import_files(spark, str(tmp_path), str(tmp_path / "tables"))


def test_import_fails_without_source_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        import_files(spark, str(tmp_path), str(tmp_path / "tables"))
