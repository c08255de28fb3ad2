"""Tests for readers and writers. The malformed lines and response bodies are synthetic."""

import csv
import json
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recordlens.functions.geometry import GEOMETRY
from recordlens.sources.csv_files import layer_to_wkt, layer_from_wkt
from recordlens.sources.geojson import parse_features
from recordlens.sources.outputs import Outputs
from recordlens.sources.replies import parse_replies
from recordlens.sources.schemas import SchemaError
from recordlens.sources.sheet_lines import parse_ad_lines
from recordlens.sources.tables import validate_table_schemas
from tests.layers import square, town
from tests.support import assert_same_rows, frame

RING = [[0, 0], [4, 0], [4.5, 3e2], [0, 0]]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    characters = ['"', ",", "\r", "\n", "\\", " ", "#", "\ufeff", "é"]
    texts = [
        None,
        "",
        *("".join(chars) for n in (1, 2, 3) for chars in product(characters, repeat=n)),
    ]
    rows = [(text, row_id, text) for row_id, text in enumerate(texts)]
    outputs = Outputs(spark, tmp_path)
    df = frame(spark, "a string, n int, z string", rows)
    assert_same_rows(outputs.replace_csv("t", df), rows)

    written_rows = []
    for file in Path(outputs.current_path("t")).glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            written_rows += [
                (row["a"], int(row["n"])) for row in csv.DictReader(csv_file)
            ]
    assert_same_rows(
        written_rows, [("NA" if text is None else text, n) for text, n, _ in rows]
    )


def test_wkt_round_trip_preserves_precision_and_names(spark, tmp_path):
    towns = [
        town(
            "NA",
            [square(0.1 + 0.2, -1e-7, 1e21 / 3), square(1, 1, 1)],
            [square(-5, -5, 1)],
        ),
        town("", [square(0, 0, 2)]),
    ]
    schema = f"town string, geometry {GEOMETRY.simpleString()}"
    layer_df = frame(spark, schema, map(dict.values, towns))
    wkt_df = layer_to_wkt(layer_df)
    assert wkt_df.filter("town = ''").first().geometry == (
        "MULTIPOLYGON (((0.0 0.0, 2.0 0.0, 2.0 2.0, 0.0 2.0, 0.0 0.0)))"
    )
    restored_df = layer_from_wkt(
        Outputs(spark, tmp_path).replace_csv("t", wkt_df), "town"
    )
    assert sorted(restored_df.collect()) == sorted(layer_df.collect())


def test_layer_to_wkt_rejects_wrong_geometry_type(spark):
    with pytest.raises(SchemaError, match="geometry"):
        layer_to_wkt(frame(spark, "town string, geometry array<double>", []))


def test_all_schema_errors_are_reported_together(spark, tmp_path):
    frame(spark, "address string, lon string", []).write.parquet(
        f"{tmp_path}/gazetteer.parquet"
    )
    with pytest.raises(
        SchemaError, match="lon should be double but is string.*lat .* is missing"
    ):
        validate_table_schemas(spark, str(tmp_path), "gazetteer")


def test_output_is_replaced_only_after_write_completes(spark, tmp_path):
    outputs = Outputs(spark, tmp_path)
    schema = spark.range(1).schema
    assert outputs.read_table("t", schema).isEmpty()
    outputs.replace_table("t", spark.range(2))
    with pytest.raises(KeyboardInterrupt), outputs.replacing("t") as path:
        spark.range(50).write.parquet(f"{path}/first_half")
        raise KeyboardInterrupt
    assert_same_rows(outputs.read_table("t", schema), [[0], [1]])

    outputs.replace_table(
        "t", outputs.read_table("t", schema).withColumn("id", F.col("id") + 5)
    )
    assert_same_rows(Outputs(spark, tmp_path).read_table("t", schema), [[5], [6]])


def test_direct_read_has_no_duplicates_after_rerun_and_interrupted_write(
    spark, tmp_path
):
    Outputs(spark, tmp_path).replace_csv("t", spark.range(1))
    user_file = tmp_path / "t" / "note.txt"
    user_file.write_text("mine")
    Outputs(spark, tmp_path).replace_csv("t", spark.range(3))
    with pytest.raises(KeyboardInterrupt), Outputs(spark, tmp_path).replacing(
        "t"
    ) as path:
        spark.range(50).write.csv(path)
        raise KeyboardInterrupt
    lines = [
        line
        for file in (tmp_path / "t").rglob("*.csv")
        for line in file.read_text().split()
    ]
    assert sorted(line for line in lines if line != "id") == ["0", "1", "2"]
    assert user_file.read_text() == "mine"
    assert not list((tmp_path / "_staging").iterdir())


def test_run_deletes_own_old_versions_and_archives_those_of_other_runs(spark, tmp_path):
    Outputs(spark, tmp_path).replace_table("t", spark.range(1))
    outputs = Outputs(spark, tmp_path)
    for num_rows in (2, 3, 4):
        outputs.replace_table("t", spark.range(num_rows))
    (archived_path,) = (tmp_path / "_superseded" / "t").iterdir()
    assert_same_rows(pq.read_table(archived_path), [[0]])
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 2


def test_interrupted_directory_swap_loses_no_data(spark, tmp_path):
    schema = Outputs(spark, tmp_path).replace_table("t", spark.range(2)).schema
    (tmp_path / "t").rename(tmp_path / "_pending" / "t")
    outputs = Outputs(spark, tmp_path)
    appended_df = outputs.read_table("t", schema).union(spark.range(2, 3))
    assert_same_rows(outputs.replace_table("t", appended_df), [[0], [1], [2]])


def test_parse_ad_lines_extracts_fields_and_flags_malformed_lines(spark):
    def make_line(name="n", year="1844", suffix=""):
        return f"{name},,,,,,,,,,{year},,,id{suffix}"

    expected = {
        make_line(suffix="\r"): ("ok", "n", 1844),
        make_line('" a, ""b"" \\"', '" 007 "'): ("ok", 'a, "b" \\', 7),
        make_line('""""', "NA "): ("ok", '"', None),
        make_line('""""""'): ("ok", '""', 1844),
        make_line('""'): ("ok", None, 1844),
        make_line('"' + 'x""' * 50_000 + '"'): ("ok", 'x"' * 50_000, 1844),
        make_line(year="18440"): ("bad_year", None, None),
        make_line(year="-184"): ("bad_year", None, None),
        make_line(year="١٨٤٤"): ("bad_year", None, None),
        make_line(year="x", suffix=","): ("bad_fields", None, None),
        make_line('"open'): ("bad_fields", None, None),
        make_line('"a"b'): ("bad_fields", None, None),
        make_line('a""b'): ("bad_fields", None, None),
        "\r\r": ("bad_fields", None, None),
    }
    lines = ["the header", "", "\r", *expected]
    schema = "file_name string, line_no long, line_text string"
    parsed_df = parse_ad_lines(
        frame(spark, schema, [("f", n, t) for n, t in enumerate(lines, 1)])
    )
    assert {
        r.line_text: (r.status, r.name, r.year) for r in parsed_df.collect()
    } == expected


def feature(coordinates, geometry_type="Polygon", name="PRÉ"):
    geometry = {"coordinates": coordinates, "type": geometry_type}
    return json.dumps({"geometry": geometry, "properties": {"town": 1, "TOWN": name}})


def with_extra_properties(document):
    properties = [
        '"n": 1, "n": 1',
        '"_seal": [{}]',
        '"n": ' + json.dumps("x" * 21_000_000),
    ]
    return [f"{{{extra}, {document[1:]}" for extra in properties]


def with_trailing_text(document):
    return [
        document + suffix
        for suffix in (',"end"', ',"end"] junk', ',{"_seal":""}]', ",", "}", "{}")
    ]


def test_reply_is_valid_only_if_body_is_a_single_json_object(spark):
    body = '{"status": "OK", "results": [{"geometry": {"location": {"lat": 1, "lng": 2.5}}}]}'
    valid = [body, *with_extra_properties(body)]
    invalid = with_trailing_text(body)
    rows = [(row_id, "a", text) for row_id, text in enumerate(valid + invalid)]
    parsed_df = parse_replies(
        frame(spark, "number int, address string, body string", rows)
    )
    outcomes = [("OK", 2.5, True)] * len(valid) + [("UNREADABLE", None, False)] * len(
        invalid
    )
    expected = [(row_id, *outcome) for row_id, outcome in enumerate(outcomes)]
    assert_same_rows(parsed_df.select("number", "status", "lon", "good"), expected)


def test_parse_features_assigns_validation_status(spark):
    valid = feature([RING])
    cases = {
        "ok": [
            valid,
            f" \t{valid}\r\n",
            feature([[RING, RING], [RING]], "MultiPolygon", ""),
            feature([RING], name='null "7" \\ 😀'),
            *with_extra_properties(valid),
        ],
        "bad_json": [
            *with_trailing_text(valid),
            valid.replace('"town": 1', '"town": 01'),
            valid.replace('"town": 1', '"town": "a\tb"'),
            valid.replace('"town": 1', '"town": [1,]'),
            "",
            "null",
            f"[{valid}]",
            valid[:-1],
            f"{valid} x",
            f"{valid}]",
            f"{valid},{valid}",
            valid.replace('"', "'"),
            feature([[[float("nan"), 0], *RING]]),
        ],
        "no_name": [
            "{}",
            '{"properties": 3}',
            *(feature([RING], name=n) for n in (None, 7, [])),
        ],
        "bad_geometry": [
            '{"properties": {"TOWN": "A"}}',
            '{"properties": {"TOWN": "A"}, "geometry": null}',
            feature([1, 2], "Point"),
            feature([RING], "MultiLineString"),
            feature([[RING]]),
            feature([RING], "MultiPolygon"),
            feature([1, 2], "MultiPolygon"),
            feature(RING),
            feature(None),
            feature(7),
            feature("[[[0,0]]]"),
            feature([]),
            feature([RING, []]),
            *(
                feature([[*RING, p]])
                for p in ([0], [0, 0, 0], ["0", 0], [0, None], [0, True], 0)
            ),
            feature([[{"x": 0, "y": 0}] * 4]),
            valid.replace("4.5", "1e999"),
        ],
        "bad_ring": [
            feature([RING[:-1] + [[1, 1]]]),
            feature([RING, [[0, 0], [1, 1], [0, 0]]]),
        ],
    }
    expected = {text: status for status, texts in cases.items() for text in texts}
    rows = parse_features(
        frame(spark, "line_text string", [[text] for text in expected])
    ).collect()
    assert {row.line_text: row.status for row in rows} == expected
    assert all(
        (row.geometry is None) == (row.town is None) == (row.status != "ok")
        for row in rows
    )

    (parsed,) = (row for row in rows if row.line_text == valid)
    assert (parsed.town, parsed.geometry) == ("PRÉ", [[list(map(tuple, RING))]])
