"""Tests for fuzzy geocoding of free-text addresses. All typos are synthetic."""

import random
import re

from recordlens.operators.geocode import build_position_lookup
from recordlens.plans.geocoding.free_text import match_gazetteer_entries
from recordlens.plans.geocoding.jobs import geocode_free_text
from recordlens.settings import DEFAULT_STUDY
from recordlens.sources.tables import read_table
from tests.support import assert_same_rows, frame, read_input_rows

GAZETTEER = [
    "Fennelburg, MA",
    "Mill St, Fennelburg, MA",
    "10 Mill St, Fennelburg, MA",
    "40 Mill Street, Fennelburg, MA",
    "7 Old Ferry Lane, Fennelburg, MA",
    "Fennelburg, VT",
    "somewhere",
    "3 Kiln Row, Tarnhill, MA",
    "3 Kiln Row, Fennelburg, MA",
    "Avon, NH",
    "1 Mill St, Avon, NH",
    "1000 Mill St, Avon, NH",
    "Ferry Rd, Avon, NH",
    "Old North Ferry Rd, Avon, NH",
    "Lee, MA",
    "Lea, MA",
]
EXPECTED_MATCHES = [
    ("10  mill st", "Fennelburg", "MA", "exact", "10 MILL ST, FENNELBURG, MA", 0),
    (
        "No. 40 Mill St.",
        "Fennelburgh",
        "ma",
        "house",
        "40 MILL STREET, FENNELBURG, MA",
        0,
    ),
    ("10 Mil Street", "Fenelburg", "MA", "house", "10 MILL ST, FENNELBURG, MA", 2),
    ("31 Mill", "Fennelburg", None, "near_house", "40 MILL STREET, FENNELBURG, MA", 0),
    (
        "5000 Mill St",
        "Fennelburg",
        "MA",
        "near_house",
        "40 MILL STREET, FENNELBURG, MA",
        0,
    ),
    ("Mill Street", "Fennelburg", "MA", "street", "MILL ST, FENNELBURG, MA", 0),
    ("999 Mill St", "Avon", "NH", "near_house", "1000 MILL ST, AVON, NH", 0),
    (
        "a pump in Old North Ferry Rd",
        "Avon",
        "NH",
        "street",
        "OLD NORTH FERRY RD, AVON, NH",
        0,
    ),
    ("over the bank, 1000 Mill St", "Avon", "NH", "house", "1000 MILL ST, AVON, NH", 0),
    ("1 Mlil St", "Avon", "NH", "house", "1 MILL ST, AVON, NH", 1),
    (None, "Avom", "NH", "town", "AVON, NH", 1),
    (None, "Lex", "MA", "none", None, None),
    ("a pump in Old Ferry Ln.", "Fennelburg", "MA", "street", GAZETTEER[4].upper(), 0),
    ("10 Mill Lane", "Fennelburg", "MA", "town", "FENNELBURG, MA", 0),
    ("10 Mill St", "Fennelburg", "VT", "town", "FENNELBURG, VT", 0),
    ("behind Mr. Awl's forge", "Fennelburg", "MA", "town", "FENNELBURG, MA", 0),
    (None, "Fennelburg", "MA", "town", "FENNELBURG, MA", 0),
    ("10 Mill St", "Elsewhere", "MA", "none", None, None),
    ("40 Mill St.", None, "MA", "house", "40 MILL STREET, FENNELBURG, MA", 0),
    ("40 Mill St.", None, "VT", "none", None, None),
    ("3 Kiln Row", None, "MA", "none", None, None),
    (None, None, None, "none", None, None),
]
ADDRESS_SCHEMA = "address string, city string, state string"


def test_address_variants_match_expected_entries(spark):
    entries = [(address, 1.0, 2.0) for address in GAZETTEER]
    gazetteer_df = frame(spark, "address string, lon double, lat double", entries)
    matched_df = match_gazetteer_entries(
        frame(spark, ADDRESS_SCHEMA, EXPECTED_MATCHES),
        build_position_lookup(gazetteer_df),
        DEFAULT_STUDY,
    )
    assert_same_rows(matched_df.drop("lon", "lat"), EXPECTED_MATCHES)


def test_matches_known_addresses_with_typos_in_street_and_town(spark, sample):
    rng = random.Random(1)

    def add_typo(word):
        index = rng.randrange(len(word))
        return word[:index] + rng.choice(["", "Q", word[index] * 2]) + word[index + 1 :]

    positions_df = build_position_lookup(read_table(spark, sample, "gazetteer"))
    address_pattern = re.compile(r"(\d+) (\w+) (\S+), (\w+), (\w+)")
    matches = (
        address_pattern.fullmatch(row.address_key) for row in positions_df.collect()
    )
    noisy_rows = [
        (f"{m[1]} {add_typo(m[2])} {m[3]}", add_typo(m[4]), m[5], m[0])
        for m in matches
        if m
    ]
    matched_df = match_gazetteer_entries(
        frame(spark, f"{ADDRESS_SCHEMA}, truth string", noisy_rows),
        positions_df,
        DEFAULT_STUDY,
    )
    assert (
        matched_df.filter("matched_key = truth").count() > 0.97 * len(noisy_rows) > 500
    )


def test_mention_counts_sum_to_input_row_count(spark, any_inputs):
    rows = geocode_free_text(spark, any_inputs).collect()
    assert len({row[:3] for row in rows}) == len(rows)
    assert sum(row.mentions for row in rows) == sum(
        len(read_input_rows(any_inputs, table)) for table in ("ads", "listings")
    )
    assert all((row.lon is None) == (row.level == "none") for row in rows)
