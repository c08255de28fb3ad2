"""Tests for join operators, including skewed inputs with a third of all rows on one key."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from recordlens.operators.geocode import (
    count_addresses,
    geocode,
    geocode_with_skew_handling,
    build_position_lookup,
    geocode_address_counts,
)
from recordlens.operators.joins import (
    join_lookup,
    join_by_key,
    mark_possible_matches,
    salted_enrich,
    salted_join,
)
from recordlens.operators.spelling import one_edit_join
from recordlens.plans.identities.jobs import linked_records
from recordlens.plans.inputs import Inputs
from recordlens.plans.lives.jobs import first_marriages
from recordlens.plans.maps.points import PERSON_POINTS
from recordlens.session import session_settings
from recordlens.settings import DEFAULT_STUDY
from tests.support import assert_same_rows, frame, max_partition_fraction, make_inputs


def test_aqe_splits_skewed_partition_in_join_with_aggregate(spark, capsys):
    low_threshold_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS address_key", "md5(string(id)) AS filler"
    )
    gazetteer_df = spark.range(60_000).selectExpr(
        "string(id) AS address", "1d AS lon", "2d AS lat"
    )
    with session_settings(spark, low_threshold_conf):
        geocoded_df = join_lookup(
            df, build_position_lookup(gazetteer_df), "address_key"
        )
        assert [row.lon for row in geocoded_df.collect()] == [1.0] * 60_000
        geocoded_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_null_keys_match_only_in_null_safe_join(spark):
    df = frame(spark, "key string", [["a"], [None], ["b"]])
    lookup_df = frame(spark, "key string, value int", [("a", 1), (None, 2)])
    assert_same_rows(
        join_lookup(df, lookup_df, "key"), [("a", 1), (None, None), ("b", None)]
    )
    assert_same_rows(
        join_lookup(df, lookup_df, "key", nulls_match=True),
        [("a", 1), (None, 2), ("b", None)],
    )


def test_possible_matches_have_no_false_negatives_and_few_false_positives(spark):
    marked_df = mark_possible_matches(
        spark.range(200_000), spark.range(50_000), ["id"], "may_match"
    )
    assert marked_df.filter("id < 50000 AND NOT may_match").isEmpty()
    assert marked_df.filter("may_match").count() < 50_500


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="key"):
        join_by_key(frame(spark, "key int", []), frame(spark, "key long", []), "key")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("rows_per_part", [1, 7, 1000])
def test_salted_join_matches_unsalted_join(spark, rows_per_part):
    rng = random.Random(1)

    def make_skewed_rows(count):
        return [(n, rng.choice([0, None, rng.randrange(60)])) for n in range(count)]

    left = frame(spark, "a int, key int", make_skewed_rows(40))
    right = frame(spark, "b int, key int", make_skewed_rows(200))
    left_counts, right_counts = (side.groupBy("key").count() for side in (left, right))
    salt_options = {
        "left_counts": left_counts,
        "right_counts": right_counts,
        "rows_per_part": rows_per_part,
    }
    for how in ("inner", "left"):
        salted_df = salted_join(left, right, "key", how, **salt_options)
        assert_same_rows(salted_df, left.join(right, "key", how))
    lookup_df = left.groupBy("key").max("a")
    salted_df = salted_enrich(
        right, lookup_df, "key", counts=right_counts, rows_per_part=rows_per_part
    )
    assert_same_rows(salted_df, right.join(lookup_df, "key", "left"))


@pytest.mark.usefixtures("as_if_large")
def test_hot_and_null_addresses_are_evenly_partitioned(spark):
    df = spark.range(1_500_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS address"
    )
    gazetteer_df = frame(
        spark, "address string, lon double, lat double", [("HOT", 1.0, 2.0)]
    )
    assert (
        max_partition_fraction(
            geocode(df, "address", build_position_lookup(gazetteer_df))
        )
        < 0.2
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_address_missing_from_gazetteer_is_evenly_partitioned(spark):
    df = spark.range(900_000).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id)) AS address"
    )
    gazetteer_df = frame(
        spark, "address string, lon double, lat double", [("1", 1.0, 2.0)]
    )
    geocoded_counts_df = geocode_address_counts(
        count_addresses(df, "address"), build_position_lookup(gazetteer_df)
    )
    assert (
        max_partition_fraction(
            geocode_with_skew_handling(df, "address", geocoded_counts_df)
        )
        < 0.2
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("lefts", "rights"), [(300_000, 3), (3, 300_000), (24_000, 24_000)]
)
def test_hot_key_on_either_side_is_evenly_partitioned(spark, lefts, rights):
    left, right = (
        spark.range(size).selectExpr(f"id AS {name}", "if(id % 3 = 0, 0, id) AS key")
        for name, size in (("a", lefts), ("b", rights))
    )
    assert max_partition_fraction(salted_join(left, right, "key", "left")) < 0.25


def test_salts_all_hot_keys_when_there_are_over_100(spark):
    left = spark.range(150).selectExpr("id AS key")
    right = spark.range(150 * 400).selectExpr("id AS b", "id % 150 AS key")
    salt_options = {"right_counts": right.groupBy("key").count(), "rows_per_part": 10}
    joined_df = salted_join(left, right, "key", "left", **salt_options)
    key_partition_counts = (
        joined_df.groupBy("key", F.spark_partition_id()).count().collect()
    )
    assert sum(row["count"] for row in key_partition_counts) == 150 * 400
    assert max(row["count"] for row in key_partition_counts) < 200


@pytest.mark.parametrize(
    "product_of",
    [
        first_marriages,
        linked_records,
        lambda spark, input_dir: PERSON_POINTS.contents(
            Inputs(spark, input_dir), DEFAULT_STUDY
        )[0],
    ],
)
def test_many_to_many_join_of_small_tables_is_evenly_partitioned(
    spark, tmp_path, product_of
):
    shared_fields = {"name": "Ada Hem", "name_id": "Hem A", "ad_id": "x", "state": "MA"}
    rows = [
        {
            "row_id": n,
            "ad_link": str(n),
            "spouse": str(n),
            "birth_date": str(1000 + n),
            **shared_fields,
        }
        for n in range(2000)
    ]
    people = [{**row, "marriage_date": "1830"} for row in rows]
    input_dir = make_inputs(tmp_path, people=people, ads=rows, ad_links=rows)
    assert max_partition_fraction(product_of(spark, input_dir)) < 0.25


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_one_edit_join_finds_each_pair_once(spark):
    texts = ["".join(chars) for n in range(5) for chars in product("a😀 ", repeat=n)]
    texts += ["x" * 3000, "x" * 2999, "x" * 2999 + "y"]
    left, right = (
        frame(spark, f"{column} string", [[t] for t in [None, *texts]])
        for column in "ab"
    )
    assert_same_rows(
        one_edit_join(left, "a", right, "b"),
        [pair for pair in product(texts, texts) if is_one_edit_apart(*pair)],
    )


@pytest.mark.parametrize("swaps", [False, True])
def test_one_edit_join_finds_edit_at_every_position_of_long_string(spark, swaps):
    text = "".join(random.Random(1).choices("ab😀", k=129))
    edits = {
        text[:i] + char + text[i + skip :]
        for i, char, skip in product(range(130), "ac", (0, 1))
    }
    edits |= {text[:i] + text[i + 1 :] for i in range(129)}
    transpositions = {
        text[:i] + text[i + 1] + text[i] + text[i + 2 :] for i in range(128)
    }
    left = frame(spark, "a string", [[text]])
    right = frame(
        spark,
        "b string",
        [[variant] for variant in edits | transpositions | {f"c{text}c"}],
    )
    expected = (edits | transpositions if swaps else edits) - {text}
    matched_df = one_edit_join(left, "a", right, "b", swaps=swaps)
    assert_same_rows(matched_df.select("b"), [[variant] for variant in expected])


def test_one_edit_join_handles_very_long_strings(spark):
    text = "".join(random.Random(1).choices("abcdef", k=40_000))
    left = frame(spark, "a string", [[text]])
    right = frame(spark, "b string", [[text[:20_000] + text[20_001:]], [text[1:-1]]])
    assert_same_rows(
        one_edit_join(left, "a", right, "b").select(F.length("b")), [[39_999]]
    )


def test_one_edit_join_matches_only_within_blocking_key(spark):
    left = frame(spark, "town int, a string", [(1, "MIL")])
    right = frame(spark, "town int, b string", [(1, "MILL"), (2, "MILE")])
    assert_same_rows(
        one_edit_join(left, "a", right, "b", ["town"]), [(1, "MIL", "MILL")]
    )
