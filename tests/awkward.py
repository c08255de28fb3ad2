"""Small input tables of edge cases. All names, texts and malformed values are synthetic."""

import json
import math
import random
from datetime import timedelta

from recordlens.sources.schemas import AD_FIELDS, PERSON_FIELDS
from tests.layers import make_town_grid
from tests.support import parse_utc

MISSING_VALUES = [None, "", "NA", "NA ", " \t"]
NAMES = [
    "Ada Thimble",
    "ada  thimble",
    "Miss B. Spool",
    "Bobbin C",
    "Noël Hem; Ada Thimble",
    "-",
    "Ozias Plimvane",
    "Huldah Brixmere",
    'D. "Dot" O\'Seam & Co. <late>',
    "Ada Thimble\u00a0",
]
LABELS = [
    "Thimble A",
    "Thimble B",
    "Thimble AA",
    "thimble A",
    "Spool B",
    "Spol B",
    "Sopol B",
    "Hëm N",
    "Hem N",
    "Hem N; Thimble A",
    "Spool B; Spool B",
    "Spool B; ; Bobbin C",
    "Bobbin C;  Tuck 😀",
    "Tuck 😀",
    "Tuck 😁",
    "X",
    "Y",
    "Dart; Gore; Yoke; Welt",
    "Yoke; Welt; Cuff",
]
TITLES = [
    "Milliner",
    "milliner",
    "MILLINER",
    "Dressmaker; milliner",
    "Milliner; Milliner",
    "Tailor",
    "Mantua-Maker; ; apprentices",
    "Tailor; tailoress",
    "Tailoress;Dressmaker",
    "Store owner",
    "Tailoress; apprentices",
    "Corsetière; NA",
]
TOWNS = [
    "QUILLBURY",
    "FENNELBURG",
    "TARNHILL",
    "TARNHALL",
    "GRANDPRÉ",
    "NA",
    'EMPTY, "VALE"',
]
CITIES = [
    "Quillbury",
    "Quillbury",
    "Quillbury",
    "QUILLBURY",
    "Quilbury",
    "Fennelburgh",
    "fennelburgh",
    "Fennelburg",
    "Tarnhill",
    "Tarnhull",
    "Grandpré",
    "Grandpre",
    "na",
    "Nowhere",
]
STATES = ["MA"] * 8 + ["ma", "VT"]
ADDRESSES = [
    "1 Mill St",
    "1  mill st",
    "22 Mill St",
    "7  Mill St",
    "Mill St",
    "9",
    '"by the well, east"',
]
DATES = [
    "9 April 1802",
    "9/apr./1802",
    "29 February 1804",
    "28 Feb 1805",
    "29 February 1800",
    "1802?",
    "31 January 1820",
    "1 March 1820",
    "30 June 1844",
    "31 December 1844",
    "MAY 1831",
    "1844",
    "1861",
    "31 June 1802",
    "abt 1802",
    "May 3, 1802",
    "3 1802",
    "Sept 1802",
    "0000",
    "0 May 1802",
    "1802 ",
    "10 October 1582",
    "0001",
    "9999",
    "１８０２",
    "(07 july 1826)",
]
SPOUSES = [
    "Eli Awl",
    "Eli Awl (1st); Job Last (2nd)",
    "Job Last (2nd)",
    "Eli Awl (a cooper; moved)",
    "; Job",
]
TEXTS = [
    'needs "hands", at once',
    "two\nlines\r\nand a \\",
    "rooms to let",
    "-",
    "long " * 5000,
]
AD_IDS = ["Quillbury1844", "Quillbury1844", "Thimble 1", "Spool 2", "Hem 3"]
YEARS = [None, 1844, 1844, 1844, 1790, 1809, 1810, 1845, 1859, 0, -7, 18440]
RESPONSE_BODIES = [
    None,
    "",
    "not json",
    "[]",
    '"OK"',
    '{"status": 7}',
    '{"status": null}',
    '{"status": ""}',
    '{"status": "ZERO_RESULTS", "results": []}',
    '{"status": "OK", "results": []}',
    '{"status": "OK", "results": [{"geometry": {}}]}',
    '{"status": "OK", "results": {"a": 1}}',
    '{"status": "OK", "results": [{"geom',
    '{"status": "OK"} and more',
    "{'status': 'OK'}",
]
LOCATIONS = [
    (-72.5, 42),
    (-72, 41.25),
    (180, -90),
    (181, 41),
    (-72, None),
    ("-72", "41"),
    (True, 1),
]

_VALUES_BY_COLUMN = {
    "name": NAMES,
    "father": NAMES,
    "mother": NAMES,
    "name_id": LABELS,
    "job_title": TITLES,
    "address": ADDRESSES,
    "street_address": ADDRESSES,
    "city": CITIES,
    "state": STATES,
    "birth_date": DATES,
    "ad_date": DATES,
    "death_date": DATES,
    "spouse": SPOUSES,
    "ad_id": AD_IDS,
    "marriage_date": [*DATES, "1820; 1831", "; 1831", "1 May 1825; ; 1850"],
    "ad_type": ["Hands wanted", "Rooms to let"],
    "confidence": ["low", "medium", "high", "High"],
    "additional_details": TEXTS,
    "notes": TEXTS,
}


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables from low-cardinality values, forcing duplicate keys and rows."""
    rng = random.Random(seed)

    def random_value(column: str) -> str | int | None:
        if column == "year":
            return rng.choice(YEARS)
        if rng.random() < 0.15:
            return rng.choice(MISSING_VALUES)
        value = rng.choice(_VALUES_BY_COLUMN.get(column, TEXTS[:4]))
        return rng.choice(["", "", " ", "\t"]) + value + rng.choice(["", "", " \t"])

    def make_sheet(
        num_rows: int, columns: list[str], id_col: str | None = None
    ) -> list[dict]:
        rows = [
            {column: random_value(column) for column in columns}
            for _ in range(num_rows)
        ]
        rows += rng.choices(rows, k=num_rows // 5)
        row_ids = rng.sample(range(-50, 10_000), len(rows))
        return (
            [{id_col: row_id, **row} for row_id, row in zip(row_ids, rows)]
            if id_col
            else rows
        )

    people = make_sheet(120, PERSON_FIELDS.names, "row_id")
    unmatched_labels = rng.sample(LABELS, 8)
    for person in people:
        if (person["name_id"] or "").strip() in unmatched_labels:
            person["name_id"] = person["name_id"].strip()[:-1] + rng.choice(
                ["", "é", "Zé"]
            )

    listing_columns = (
        "name street_address city state job_title year source_name".split()
    )
    return {
        "ads": make_sheet(250, AD_FIELDS.names, "row_id"),
        "people": people,
        "listings": make_sheet(250, listing_columns),
        "ad_links": make_sheet(8, ["ad_id", "ad_link"]),
        "name_fixes": make_sheet(5, ["name", "name_id"], "fix_id"),
        "towns": make_town_grid(3, rng, names=TOWNS),
        "gazetteer": _make_gazetteer(rng),
        "geocoder_replies": _make_replies(rng),
        "ad_lines": _make_ad_lines(rng, make_sheet(80, AD_FIELDS.names)),
        "boundary_lines": [
            {"line_id": i, "line_text": b or "{}"}
            for i, b in enumerate(RESPONSE_BODIES)
        ],
    }


def _place(rng: random.Random) -> str:
    street = rng.choice(["", "", *[f"{address}, " for address in ADDRESSES]])
    return (
        rng.choice(["", " "])
        + f"{street}{rng.choice(CITIES)},{rng.choice([' ', '  '])}MA"
    )


def _make_gazetteer(rng: random.Random) -> list[dict]:
    def random_coordinate(center: float) -> float | None:
        edge_case = rng.choice([None, math.nan, math.inf, 400.0, 90.0, -90.0, 0.0])
        return (
            edge_case
            if rng.random() < 0.15
            else round(center + rng.uniform(-0.06, 0.06), 7)
        )

    addresses = [None, "", "  ", *[_place(rng) for _ in range(70)]]
    return [
        {
            "address": a,
            "lon": random_coordinate(-71.45),
            "lat": random_coordinate(41.04),
        }
        for a in addresses
    ]


def _make_replies(rng: random.Random) -> list[dict]:
    def make_response_body() -> str:
        results = [
            {"geometry": {"location": {"lat": lat, "lng": lon}}}
            for lon, lat in rng.sample(LOCATIONS, 2)
        ]
        return json.dumps(
            {"results": results, "status": rng.choice(["OK", "OK", "OK", "ok"])}
        )

    start = parse_utc("2024-03-10T05:59:59")
    replies = [
        {
            "reply_id": reply_id,
            "fetched_at": start + timedelta(seconds=rng.choice([0, 1, 1801, 9000])),
            "address": rng.choice([" ", _place(rng), _place(rng), "Quillbury, MA"]),
            "body": (
                rng.choice(RESPONSE_BODIES)
                if rng.random() < 0.4
                else make_response_body()
            ),
        }
        for reply_id in range(150)
    ]
    return replies + rng.choices(replies, k=20)


def _make_ad_lines(rng: random.Random, ads: list[dict]) -> list[dict]:
    def format_csv_field(value: str | int | None) -> str:
        text = "" if value is None else str(value).replace("\n", " ")
        is_quoted = rng.random() < 0.2 or '"' in text or "," in text
        return '"' + text.replace('"', '""') + '"' if is_quoted else text

    def make_csv_line(ad: dict) -> str:
        text = ",".join(map(format_csv_field, ad.values()))
        malformed_lines = [
            "",
            text[: rng.randrange(80)],
            text + ",",
            'a"b' + text,
            ",".join(ad),
            " ",
        ]
        return (
            rng.choice(malformed_lines) if rng.random() < 0.3 else text
        ) + rng.choice(["", "\r"])

    lines = [
        {
            "file_name": f"sheet_{i % 3}.csv",
            "line_no": i // 3 + 1,
            "line_text": make_csv_line(ad),
        }
        for i, ad in enumerate(ads)
    ]
    return lines + rng.choices(lines, k=10)
