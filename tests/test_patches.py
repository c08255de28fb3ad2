"""Test Bloom filters, heavy-hitter sketches and corrections that scan the ads only once."""

import pytest
from pyspark.sql import functions as F

from recordlens.operators import heavy_hitters
from recordlens.operators.bloom import MAX_BYTES_CONF, BloomFilter
from recordlens.operators.heavy_hitters import HeavyHitters, find_frequent_values
from recordlens.operators.patches import join_patches
from recordlens.plans.identities import jobs
from recordlens.plans.identities.links import compute_fix_outcomes
from recordlens.session import session_settings
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    frame,
    read_input_rows,
    max_partition_fraction,
    make_inputs,
)


def test_large_bloom_filter_has_low_false_positive_rate(spark, record_property):
    num_keys = 20_000_000
    bloom = BloomFilter.of(spark.range(num_keys), ["id"])
    marked_df = bloom.mark(spark.range(0, 2 * num_keys, 20), ["id"], "ok")
    match_rates = dict(
        marked_df.groupBy(F.col("id") < num_keys)
        .agg(F.avg(F.col("ok").cast("int")))
        .collect()
    )
    record_property("false_positives", match_rates[False])
    assert match_rates[True] == 1 and match_rates[False] < 0.002


@pytest.mark.parametrize(
    ("keys", "least", "most"), [(60_000, 0.01, 0.03), (70_000, 1, 1)]
)
def test_bloom_filter_respects_size_limit(spark, keys, least, most):
    with session_settings(spark, {MAX_BYTES_CONF: "64000"}):
        bloom = BloomFilter.of(spark.range(keys), ["id"])
    false_positives = (
        bloom.mark(spark.range(keys + 100_000), ["id"], "ok").filter("ok").count()
        - keys
    )
    assert bloom.size <= 1000 and least <= false_positives / 100_000 <= most


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("filter_bytes", ["0", "100000"])
def test_join_patches_matches_left_join_and_distributes_hot_key(spark, filter_bytes):
    key_expr = "CASE id % 3 WHEN 0 THEN '0' WHEN 1 THEN string(id) END AS key"
    df = spark.range(450_000).selectExpr("id", key_expr)
    patches = spark.range(0, 500_000, 50).selectExpr("string(id) AS key", "-id AS new")
    with session_settings(spark, {MAX_BYTES_CONF: filter_bytes}):
        patched_df = join_patches(df, patches, "key")
    assert patched_df.columns == ["id", "key", "new"]
    checksum_aggs = F.count("*"), F.bit_xor(F.xxhash64("id", "key", "new"))
    assert (
        patched_df.agg(*checksum_aggs).first()
        == df.join(patches, "key", "left").agg(*checksum_aggs).first()
    )
    assert max_partition_fraction(patched_df.filter("new IS NOT NULL")) < 0.4


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job", [jobs.apply_name_fixes, jobs.linked_records, jobs.near_miss_name_ids]
)
def test_job_scans_ads_once(spark, small_sample, count_reads, job):
    rows_read = count_reads("ads")
    assert_same_rows(
        job(spark, small_sample), run_sql_definition(job.__name__, small_sample)
    )
    assert rows_read.value == len(read_input_rows(small_sample, "ads"))


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_introduced_by_fixes_is_distributed_across_partitions(spark, tmp_path):
    people = [{"row_id": n, "name_id": "new" if n else "old"} for n in range(1500)]
    ads = [{"row_id": n, "name": f"N{n}", "name_id": "old"} for n in range(2000)]
    fixes = [
        {"fix_id": n, "name": f"N{n}", "name_id": f"other{n}; new"} for n in range(2000)
    ]
    input_dir = make_inputs(tmp_path, people=people, ads=ads, name_fixes=fixes)
    linked_df = jobs.linked_records(spark, input_dir)
    assert dict(linked_df.groupBy("name_id").count().collect()) == {
        "old": 1,
        "new": 1499 * 2000,
    }
    assert max_partition_fraction(linked_df) < 0.25


def test_heavy_hitter_counts_accumulate_across_passes(spark):
    df = spark.range(200_000).selectExpr(
        "id", "if(id % 10 < 3, id % 10 DIV 2, id) AS key"
    )
    hitters = HeavyHitters(df, "key")
    for condition in (F.col("id") < 100_000, F.col("id") >= 100_000):
        hitters.watch(df, condition).write.format("noop").mode("append").save()
    hot_key_counts = dict(hitters.counts().filter("rows > 1000").collect())
    assert hot_key_counts == pytest.approx({0: 40_000, 1: 20_000}, rel=0.02)


def test_large_table_is_sketched_from_sample_without_dropping_rows(spark, monkeypatch):
    monkeypatch.setattr(heavy_hitters, "_SKETCHED_BYTES", 400_000)
    df = spark.range(200_000).selectExpr("if(id % 4 = 0, 0, id) AS key")
    hitters = HeavyHitters(df, "key")
    assert hitters.watch(df).toArrow().equals(df.toArrow())
    hot_key_counts = dict(hitters.counts().filter("rows > 1000").collect())
    assert hot_key_counts == pytest.approx({0: 50_000}, rel=0.05)


@pytest.mark.usefixtures("as_if_large")
def test_linked_records_match_sql_with_sampled_sketches(spark, awkward, monkeypatch):
    monkeypatch.setattr(heavy_hitters, "_SKETCHED_BYTES", 1000)
    assert_same_rows(
        jobs.linked_records(spark, awkward),
        run_sql_definition("linked_records", awkward),
    )


def test_frequent_values_are_exact_at_threshold(spark):
    value_expr = (
        "if(id < 1000, 'just', if(id < 2001, 'over', if(id > 4000, string(id), NULL)))"
    )
    frequent_df = find_frequent_values(
        spark.range(100_000).selectExpr(f"{value_expr} AS a", "string(id) b"), 100
    )
    assert_same_rows(
        frequent_df, [("a", "over", 1001, 0.01001), ("a", None, 2000, 0.02)]
    )


def test_compute_fix_outcomes_classifies_each_fix(spark):
    ad_rows = [("A", "a"), ("A", None), ("A", "b"), ("B", "b")]
    ads = frame(spark, "name string, name_id string", ad_rows)
    expected = [
        (1, "A", "x", "overruled", 0, 0),
        (2, "A", "a", "applied", 3, 2),
        (3, "A", None, "incomplete", 0, 0),
        (4, "B", "b", "needless", 1, 0),
        (5, "C", "c", "unmatched", 0, 0),
        (6, None, "c", "incomplete", 0, 0),
    ]
    fixes = frame(spark, "fix_id long, name string, name_id string", expected)
    assert_same_rows(compute_fix_outcomes(ads, fixes), expected)
