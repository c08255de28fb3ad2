"""Test jobs on small inputs, with expected results calculated by hand from the intended behavior."""

import math
from datetime import date

from recordlens.plans.charts import jobs as charts
from recordlens.plans.geocoding import jobs as geocoding
from recordlens.plans.identities import jobs as identities
from recordlens.plans.lives import jobs as lives
from recordlens.plans.maps import jobs as maps
from recordlens.plans.reports import jobs as reports
from recordlens.plans.shapes import jobs as shapes
from recordlens.plans.sheets import jobs as sheets
from recordlens.plans.towns import jobs as towns
from recordlens.plans.trades import jobs as trades
from tests.layers import square, town
from tests.support import assert_same_rows, make_inputs

KM_PER_DEGREE = 6371 * math.pi / 180


def table(columns, *rows, **defaults):
    """Build row dicts with sequential IDs starting at 1 and shared default column values."""
    return [
        {
            "row_id": row_id,
            "fix_id": row_id,
            **defaults,
            **dict(zip(columns.split(), row)),
        }
        for row_id, row in enumerate(rows, 1)
    ]


def make_town_row(names):
    return [town(name, [square(x, 0, 1)]) for x, name in enumerate(names)]


def make_labelled_inputs(tmp_path):
    return make_inputs(
        tmp_path,
        people=table(
            "name_id birth_date ad_date ad_id",
            ("A", "1800", None, "Quillbury1844"),
            (" A\t", "1810", "1830", "Quillbury1844"),
            ("B", "1840", "1830", None),
            ("NA", "1800", "1830", None),
            ("C", None, None, "other"),
        ),
        ads=table(
            "name name_id job_title",
            ("Ada", "A; A", "milliner; Milliner"),
            ("Bea", "C", "Milliner; Tailor"),
            ("Cy", "D; ; a", "Hatter"),
            ("Di", None, "Hatter"),
            ("Eli", "B", None),
        ),
        name_fixes=table("name name_id", ("Bea", "A"), ("Bea", "B"), ("Nobody", "C")),
    )


def test_linked_records(spark, tmp_path):
    linked_df = identities.linked_records(spark, make_labelled_inputs(tmp_path))
    assert_same_rows(
        linked_df.select("row_id_x", "name_id", "ad_date", "row_id_y", "name_y"),
        [
            *[(1, "A", "1844", 1, "Ada"), (2, "A", "1830", 1, "Ada")] * 2,
            (3, "B", "1830", 2, "Bea"),
            (3, "B", "1830", 5, "Eli"),
            (4, None, "1830", None, None),
            (5, "C", None, None, None),
        ],
    )


def test_link_coverage(spark, tmp_path):
    assert_same_rows(
        identities.link_coverage(spark, make_labelled_inputs(tmp_path)),
        [
            ("A", 2, 1, "linked"),
            ("B", 1, 2, "linked"),
            ("C", 1, 0, "person_only"),
            ("D", 0, 1, "ad_only"),
            ("a", 0, 1, "ad_only"),
        ],
    )


def test_ages_by_title(spark, tmp_path):
    assert_same_rows(
        lives.ages_by_title(spark, make_labelled_inputs(tmp_path)),
        [("Milliner", 3, 20.0, (44 + 20 - 10) / 3), ("Tailor", 1, -10.0, -10.0)],
    )


def test_sheet_profile(spark, tmp_path):
    links = table(
        "ad_id ad_link", ("é😀", "NA "), (" é😀 ", ""), ("É😀", None), ("-", None), ()
    )
    profile_df = sheets.sheet_profile(spark, make_inputs(tmp_path, ad_links=links))
    assert_same_rows(
        profile_df.filter("sheet = 'ad_links' OR column_name = 'year'"),
        [
            ("ad_links", "ad_id", 5, 1, 3, 1, 2),
            ("ad_links", "ad_link", 5, 5, 0, None, None),
            ("ads", "year", 0, 0, 0, None, None),
            ("listings", "year", 0, 0, 0, None, None),
        ],
    )


def make_duplicate_person_inputs(tmp_path):
    people = table(
        "name_id confidence father address city notes",
        ("A", "low", "Job", "1 Mill St", "Aton", "first"),
        ("A", "high", None, None, "Beton", None),
        ("A", "high", "NA", None, "Aton", "third"),
        ("A", "High", "Eli", None, None, None),
        (None, None, "Job", None, None, None),
        (None, None, "Eli", None, None, None),
    )
    return make_inputs(tmp_path, people=people)


def test_conflicting_research(spark, tmp_path):
    assert_same_rows(
        sheets.conflicting_research(spark, make_duplicate_person_inputs(tmp_path)),
        [
            ("A", "confidence", 3, "High", "low"),
            ("A", "father", 2, "Eli", "Job"),
            ("A", "city", 2, "Aton", "Beton"),
        ],
    )


def test_merge_people(spark, tmp_path):
    merged_df = sheets.merge_people(spark, make_duplicate_person_inputs(tmp_path))
    assert_same_rows(
        merged_df.select(
            "row_id", "merged_rows", "confidence", "father", "address", "city", "notes"
        ),
        [
            (1, 4, "high", "Job", None, "Beton", "third"),
            (5, 1, None, "Job", None, None, None),
            (6, 1, None, "Eli", None, None, None),
        ],
    )


def test_misspelt_titles(spark, tmp_path):
    titles = [
        "Tailor; Tailor",
        "Tailor",
        "Taylor",
        "TAIL-OR",
        "Tialor",
        "Hatter",
        "Matter",
        None,
    ]
    input_dir = make_inputs(tmp_path, ads=table("job_title", *zip(titles)))
    assert_same_rows(
        trades.misspelt_titles(spark, input_dir),
        [("Taylor", 1, "Tailor", 3), ("TAIL-OR", 1, "Tailor", 3)],
    )


def test_misplaced_addresses(spark, tmp_path):
    # The State Plane origin (71.5 W, 41 N) projects to easting 200,000 m, northing 750,000 m.
    layer = [
        town("ATON", [square(199_000, 749_000, 2000)]),
        town("BETON", [square(0, 0, 1)]),
    ]
    gazetteer = table(
        "address lon",
        ("1 Mill St, Aton, MA", -71.5),
        ("2 Mill St, Aton, MA", -70.0),
        ("2 mill  st, aton, ma", -69.0),
        ("Beton, MA", -71.5),
        ("Beton, VT", -71.5),
        ("Nowhere, MA", -71.5),
        ("3 Mill St, Aton, MA", None),
        lat=41.0,
    )
    assert_same_rows(
        shapes.misplaced_addresses(
            spark, make_inputs(tmp_path, towns=layer, gazetteer=gazetteer)
        ),
        [
            ("2 MILL ST, ATON, MA", -70.0, 41.0, "ATON", None),
            ("BETON, MA", -71.5, 41.0, "BETON", "ATON"),
        ],
    )


def test_family_businesses(spark, tmp_path):
    people = table(
        "name_id father mother",
        ("A", "Job Hem", "Ann"),
        ("A", "Job Hem", "Ann"),
        ("B", "JOB  HEM", "ann"),
        ("C", "Job Hem", "Ann"),
        ("D", "Job Hem", None),
        ("E", "Eli", "Zoe"),
        ("F", "Eli", "Zoe"),
        ("G", "Eli", "Amy"),
        (None, "Eli", "Amy"),
    )
    ads = table(
        "name_id", *zip(["A; B; C", "B; A", "B; A", "A; A", "A; D", "C; E", None])
    )
    assert_same_rows(
        identities.family_businesses(
            spark, make_inputs(tmp_path, people=people, ads=ads)
        ),
        [("JOB HEM", "ANN", 3, 3), ("ELI", "ZOE", 2, 0)],
    )


def make_life_date_inputs(tmp_path):
    people = table(
        "name_id birth_date marriage_date death_date",
        ("A", "1800", "May 1825; 1840", "1850"),
        ("A", "1802", "1826", "1849"),
        ("B", "abt 1800", "1825", None),
        ("C", "1820", None, "1829"),
    )
    ad_rows = (
        ("A", 1809),
        ("A", 1810),
        ("A; B; A", 1825),
        ("A; C", 1825),
        ("A", 1850),
        ("A", 1851),
    )
    ads = table("name_id year", *ad_rows, ("A", None), ("Z", 1825))
    return make_inputs(tmp_path, people=people, ads=ads)


def test_ads_around_marriage(spark, tmp_path):
    assert_same_rows(
        lives.ads_around_marriage(spark, make_life_date_inputs(tmp_path)),
        [(-16, 1, 1), (-15, 1, 1), (0, 2, 3), (25, 1, 1), (26, 1, 1)],
    )


def test_implausible_links(spark, tmp_path):
    assert_same_rows(
        lives.implausible_links(spark, make_life_date_inputs(tmp_path)),
        [
            (1, "A", 1809, 1800, 1850, "too_young"),
            (4, "C", 1825, 1820, 1829, "too_young"),
            (6, "A", 1851, 1800, 1850, "after_death"),
        ],
    )


def make_town_title_inputs(tmp_path, **titles):
    ads = table("city job_title", *titles.items(), ("Unknown", "Hatter"), state="MA")
    return make_inputs(tmp_path, ads=ads, towns=make_town_row(titles))


def test_title_regions(spark, tmp_path):
    input_dir = make_town_title_inputs(
        tmp_path,
        C="Hatter",
        B="Tailor; Hatter",
        D="Hatter",
        E=None,
        A="Hatter",
        F="Tailor",
    )
    assert_same_rows(
        towns.title_regions(spark, input_dir),
        [
            ("A", "Hatter", "A", 1),
            *[(city, "Hatter", "B", 3) for city in "BCD"],
            ("F", "Tailor", "F", 1),
        ],
    )


def test_title_regionality(spark, tmp_path):
    titles = [
        "West; Odd; All",
        "West; Even; All",
        "East; Odd; All",
        "East; Even; All",
        None,
    ]
    input_dir = make_town_title_inputs(tmp_path, **dict(zip("ABCDE", titles)))
    assert_same_rows(
        towns.title_regionality(spark, input_dir),
        [
            *[(title, 2, 1 / 6, 1 / 3) for title in ("West", "East")],
            *[(title, 2, 1 / 6, -1.0) for title in ("Odd", "Even")],
            ("All", 4, 1 / 3, None),
        ],
    )


def test_cross_source_listings(spark, tmp_path):
    location = {"city": "Quillbury", "state": "MA"}
    shared_rows = [
        ("Eli", "2 Mill St", None),
        (None, "2 Mill St", 1844),
        ("Ada  Hem", "1 Mill St", 1844),
    ]
    ads = table(
        "name address year", *shared_rows, ("Ada Hem", "1 Mill St", 1845), **location
    )
    duplicate_rows = [("ada hem", "1  MILL ST", 1844)] * 2
    listings = table(
        "name street_address year", *shared_rows, *duplicate_rows, **location
    )
    assert_same_rows(
        maps.cross_source_listings(
            spark, make_inputs(tmp_path, ads=ads, listings=listings)
        ),
        [("ADA HEM", "1 MILL ST, QUILLBURY, MA", 1844, 1, 3)],
    )


def test_geocode_backlog(spark, tmp_path):
    input_dir = make_inputs(
        tmp_path,
        ads=table(
            "city state",
            ("Aton", "MA"),
            ("ATON", "MA"),
            ("Aton", "VT"),
            ("Beton", "MA"),
        ),
        listings=table(
            "name street_address", ("Ada", None), (None, "1 Mill St"), state="MA"
        ),
        people=table("city ad_id", ("Aton", "x"), ("Aton", "unscanned"), state="MA"),
        ad_links=table("ad_id ad_link", *[("x", "x.png")] * 3),
        gazetteer=table(
            "address lon", ("aton,  ma", 999.0), ("Beton, MA", 1.0), lat=1.0
        ),
    )
    assert_same_rows(
        geocoding.geocode_backlog(spark, input_dir),
        [("ATON, MA", 0, 2, 3, True), ("NA, NA, MA", 1, 0, 0, False)],
    )


def test_geocode_outliers(spark, tmp_path):
    streets = ["Far St", "Far St", "far st", "Near St", "Lost St", None]
    places = (
        ("Aton, MA", 40.0),
        ("Far St, Aton, MA", 40.05),
        ("Near St, Aton, MA", 40.04),
    )
    input_dir = make_inputs(
        tmp_path,
        listings=table("street_address", *zip(streets), city="Aton", state="MA"),
        gazetteer=table("address lat", *places, lon=-71.0),
    )
    expected_km = 0.05 * KM_PER_DEGREE
    assert_same_rows(
        geocoding.geocode_outliers(spark, input_dir),
        [
            ("Far St", "Aton", "MA", 2, expected_km),
            ("far st", "Aton", "MA", 1, expected_km),
        ],
    )


def test_migration_flows(spark, tmp_path):
    people = table(
        "birth_city city death_place",
        ("Aton", "Fennelburgh", "Fennelburg; MA"),
        ("ATON", "Fennelburg", "Aton; MA; at home"),
        ("Aton", "Nowhere", "; MA"),
        (None, "Aton", None),
        birth_state="MA",
        state="MA",
    )
    gazetteer = table(
        "address lat", ("Aton, MA", 40.0), ("Fennelburg, MA", 41.0), lon=-71.0
    )
    assert_same_rows(
        lives.migration_flows(
            spark, make_inputs(tmp_path, people=people, gazetteer=gazetteer)
        ),
        [
            ("birth_to_home", "ATON, MA", "FENNELBURG, MA", 2, 2 / 3, KM_PER_DEGREE),
            ("birth_to_home", "ATON, MA", "NOWHERE, MA", 1, 1 / 3, None),
            ("home_to_death", "FENNELBURG, MA", "FENNELBURG, MA", 1, 1.0, 0.0),
        ],
    )


def test_directory_turnover(spark, tmp_path):
    entries_by_year = {
        1842: [
            ("Ada", "1 Mill"),
            ("Ada", "2 Mill"),
            ("Bea", "Mill"),
            ("Cy", "Mill"),
            ("Di", None),
        ],
        1845: [
            ("ADA", "2  mill"),
            ("Bea", "Kiln"),
            ("Bea", None),
            ("Di", "Mill"),
            ("Eli", None),
        ],
        1846: [("Cy", "9 Kiln"), ("Cy", "9 Kiln"), (None, "1 Mill")],
        1847: [(None, "1 Mill")],
        None: [("Zoe", "1 Mill")],
    }
    rows = [
        (year, *entry) for year, entries in entries_by_year.items() for entry in entries
    ]
    listings = table("year name street_address", *rows, city="Aton", state="MA")
    assert_same_rows(
        identities.directory_turnover(spark, make_inputs(tmp_path, listings=listings)),
        [(1842, 4, 4, 0, 0, 0, 0), (1845, 4, 1, 0, 1, 2, 1), (1846, 1, 0, 1, 0, 0, 4)],
    )


def test_distinct_ads(spark, tmp_path):
    ads = table(
        "name city year",
        ("Ada Lee", "Ash", 1840),
        (" Ada Lee\t", "Ash", 1840),
        ("ada lee", "Ash", 1840),
        ("Ada  Lee", "Ash", 1840),
        ("Ada Lee", None, None),
        ("Ada Lee", "NA", None),
        ("Ada Lee", "", None),
        ("Ada Lee", "Ash", 1841),
    )
    distinct_df = sheets.distinct_ads(spark, make_inputs(tmp_path, ads=ads[::-1]))
    assert_same_rows(
        distinct_df.select("row_id", "copies", "name", "city", "year"),
        [
            (1, 2, "Ada Lee", "Ash", 1840),
            (3, 1, "ada lee", "Ash", 1840),
            (4, 1, "Ada  Lee", "Ash", 1840),
            (5, 3, "Ada Lee", None, None),
            (8, 1, "Ada Lee", "Ash", 1841),
        ],
    )


def test_life_events(spark, tmp_path):
    input_dir = make_inputs(
        tmp_path,
        people=table(
            "name_id birth_date marriage_date death_date",
            ("A", "1800", "1830; ; abt 1840", "2 May 1860"),
            ("A", "1800", None, "NA"),
            (None, "1790", None, None),
        ),
        ads=table(
            "name name_id year",
            ("Ada", "A; B", 1830),
            ("Ada", "A", 1830),
            ("Bea", "X", 1825),
            ("Cy", "C", None),
        ),
        name_fixes=table("name name_id", ("Bea", "B")),
    )
    assert_same_rows(
        identities.life_events(spark, input_dir),
        [
            ("A", 1, "birth", "1800", date(1800, 1, 1)),
            ("A", 2, "ad", "1830", date(1830, 1, 1)),
            ("A", 3, "marriage", "1830", date(1830, 1, 1)),
            ("A", 4, "death", "2 May 1860", date(1860, 5, 2)),
            ("A", 5, "marriage", "abt 1840", None),
            ("B", 1, "ad", "1825", date(1825, 1, 1)),
            ("B", 2, "ad", "1830", date(1830, 1, 1)),
        ],
    )


def test_advertiser_careers(spark, tmp_path):
    ads = table(
        "name_id year city state",
        ("A; A", 1832, "Ash", "MA"),
        ("A", 1830, "Fennelburgh", "MA"),
        ("A", 1831, "fennelburg", "MA"),
        ("A; B", 1832, "Ash", "NH"),
        ("A", 1832, "ASH", "MA"),
        ("A", None, "Elm", "MA"),
        ("A", 1829, None, "MA"),
        ("C", None, "Ash", None),
        (None, 1830, "Ash", "MA"),
    )
    assert_same_rows(
        identities.advertiser_careers(spark, make_inputs(tmp_path, ads=ads)),
        [
            ("A", 7, 1829, 1832, 4, 3),
            ("B", 1, 1832, 1832, 1, 0),
            ("C", 1, None, None, 0, 0),
        ],
    )


def make_chart_inputs(tmp_path):
    return make_inputs(
        tmp_path,
        people=table(
            "name birth_date ad_date spouse marriage_date",
            *[("Ada", "1800", "1820", "Al", "1825")] * 2,
            ("Bea", "1800", "July 1830", "Bo (1st); Cal (2nd)", "1822; 1840"),
            ("Cy", "1800", "1821", "Dan", "1 January 1821"),
            ("Di", "1830", "1820", "Ed", "1850"),
            ("Eli", "1800", "1820", "Fay", "abt 1825"),
            ("Flo", None, "1820", "Gus", "1825"),
            ("Gia", "1800", "1820", None, None),
            ("Ozias Plimvane", "1800", "1820", "Hal", "1825"),
        ),
        ads=table(
            "job_title city state year",
            ("milliner; Milliner; dressmaker", "Ash", "MA", 1830),
            ("Dressmaker", " Ash\t", "MA", 1839),
            ("Hatter", "ash", "MA", 1840),
            ("Milliner", "Fennelburgh", "MA", 1841),
            ("Milliner; hatter", "Fennelburg", "MA", 1849),
            ("NA", "Éden", "MA", 1830),
            ("Tailoress", "Ash", "NH", 1830),
            ("Milliner", "NA", "MA", 1830),
            ("Milliner", "Ash", "MA", None),
        ),
    )


def test_ad_or_marriage_first(spark, tmp_path):
    assert_same_rows(
        lives.ad_or_marriage_first(spark, make_chart_inputs(tmp_path)),
        [
            ("Ada", "Al", "1825", "1800", "1820", 20.0, 25.0, 1),
            ("Bea", "Bo (1st)", "1822", "1800", "July 1830", 30.5, 22.0, -1),
            ("Cy", "Dan", "1 January 1821", "1800", "1821", 21.0, 21.0, 0),
            ("Di", "Ed", "1850", "1830", "1820", -10.0, 20.0, 1),
        ],
    )


def test_title_mix_by_town(spark, tmp_path):
    assert_same_rows(
        towns.title_mix_by_town(spark, make_chart_inputs(tmp_path)),
        [
            ("ASH", 1830, "Dressmaker", 2, 0.5, True),
            ("ASH", 1830, "Milliner", 2, 0.5, False),
            ("ASH", 1840, "Hatter", 1, 1.0, True),
            ("FENNELBURG", 1840, "Milliner", 2, 2 / 3, True),
            ("FENNELBURG", 1840, "hatter", 1, 1 / 3, False),
        ],
    )


def test_town_frequency(spark, tmp_path):
    assert_same_rows(
        charts.town_frequency(spark, make_chart_inputs(tmp_path)),
        [
            ("Ash", 3, 1),
            ("Fennelburg", 1, 2),
            ("Fennelburgh", 1, 3),
            ("ash", 1, 4),
            ("Éden", 1, 5),
        ],
    )


def test_title_frequency(spark, tmp_path):
    assert_same_rows(
        charts.title_frequency(spark, make_chart_inputs(tmp_path)),
        [
            ("Dressmaker", 2, 1),
            ("Hatter", 1, 2),
            ("Milliner", 6, 3),
            ("Tailoress", 1, 4),
            ("hatter", 1, 5),
            (None, 1, 6),
        ],
    )


def test_exploration_report(spark, tmp_path):
    input_dir = make_chart_inputs(tmp_path / "in")
    assert_same_rows(
        reports.exploration_report(spark, input_dir, str(tmp_path / "out")),
        [
            ("ad_year_density", 512, 8),
            ("town_frequency", 5, 7),
            ("title_frequency", 6, 12),
            ("title_trends", 2 * 512, 5 + 2),
            ("age_at_ad_density", 512, 7),
            ("marriage_age_density", 512, 4),
            ("married_age_curves", 2 * 512, 5 + 4),
            ("ad_or_marriage_first", 4, 4),
        ],
    )
