"""Test codebook validation and the time-to-marriage survival estimate on hand-computed examples."""

from recordlens.plans.lives.jobs import time_to_marriage
from recordlens.plans.sheets.jobs import check_codebook
from tests.support import assert_same_rows, make_inputs


def sheet(columns, *rows):
    return [
        {"row_id": n, **dict(zip(columns.split(), row))}
        for n, row in enumerate(rows, 1)
    ]


def test_invalid_rows_are_reported_and_quarantined_with_raw_values(spark, tmp_path):
    ads = sheet(
        "name name_id ad_id year",
        (" Ada", "wrong; too", "Quillbury1844", 1844),
        ("Eli", "e", "Quillbury1844", 1844),
        ("Ada; Eli", "a", " x", 1830),
        (None, "NA", "x", None),
        ("Una", "u", "NA ", 1850),
    )
    people = sheet(
        "name_id ad_id ad_date confidence",
        ("a", "Quillbury1844", "May 1844", "High "),
        ("e ", "Quillbury1844", "1844", "low"),
        ("u", "x", "abt 1860", None),
        ("u", "y", None, None),
        (None, "x", None, None),
    )
    fixes = [{"fix_id": 1, "name": "Ada", "name_id": "a"}]
    input_dir = make_inputs(tmp_path, ads=ads, people=people, name_fixes=fixes)
    output_dir = tmp_path / "out"
    assert_same_rows(
        check_codebook(spark, input_dir, output_dir),
        [
            ("ads", 3, "shared_ad_id", "x"),
            ("ads", 3, "unpaired_names", "a"),
            ("ads", 4, "shared_ad_id", "x"),
            ("ads", 5, "no_ad_id", None),
            ("people", 1, "bad_confidence", "High"),
            ("people", 1, "earlier_ad", "May 1844"),
            ("people", 3, "shared_name_id", "u"),
            ("people", 3, "foreign_ad", "x"),
            ("people", 4, "shared_name_id", "u"),
            ("people", 4, "unknown_ad", "y"),
            ("people", 5, "no_name_id", None),
        ],
    )

    def read_output(table_name, *columns):
        return spark.read.parquet(f"{output_dir}/{table_name}").select(
            "row_id", *columns
        )

    assert_same_rows(
        read_output("checked_ads", "name", "name_id"),
        [(1, "Ada", "a"), (2, "Eli", "e")],
    )
    assert_same_rows(read_output("checked_people", "name_id"), [(2, "e")])
    assert_same_rows(read_output("quarantined_people"), [[1], [3], [4], [5]])
    assert_same_rows(
        read_output("quarantined_ads", "ad_id", "rules"),
        [
            (3, " x", ["shared_ad_id", "unpaired_names"]),
            (4, "x", ["shared_ad_id"]),
            (5, "NA ", ["no_ad_id"]),
        ],
    )


def test_unmarried_people_are_censored_at_death(spark, tmp_path):
    people = sheet(
        "ad_date spouse marriage_date death_date name_id ad_id",
        ("1840", "A", "1840; 1850", "1700"),
        ("1841", None, None, "11 January 1841"),
        ("1842", None, "11 Jan. 1842", None, "twice"),
        ("1843", None, None, "1900", "twice"),
        (None, "B", "February 1844", None, None, "Quillbury1844"),
        ("1849", None, None, "1850"),
        ("1845", "C", None, "1900"),
        ("1845", "D", "1844", "1900"),
        ("1839", "E", "2 January 1839"),
    )
    assert_same_rows(
        time_to_marriage(spark, make_inputs(tmp_path, people=people)),
        [
            (1830, 1, 1, 1, 0, 0.0),
            (1840, 0, 5, 1, 0, 0.8),
            (1840, 10, 4, 1, 1, 0.6),
            (1840, 31, 2, 1, 0, 0.3),
            (1840, 365, 1, 0, 1, 0.3),
        ],
    )
