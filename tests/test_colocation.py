"""Test co-partitioned operations that share one shuffle, and the handling of skewed groups."""

import pytest
from pyspark.sql import functions as F

from recordlens.operators import colocation
from recordlens.operators.joins import join_lookup
from recordlens.plans.models.jobs import match_listings_to_people
from recordlens.sources.scratch import checkpoint
from tests.support import assert_same_rows, make_inputs


@pytest.mark.usefixtures("as_if_large")
def test_skewed_group_is_split_across_partitions_without_losing_rows(spark):
    skewed_df = spark.range(450_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 300)) g", "id"
    )

    def join_with_partition_id(left, right):
        return join_lookup(left, right, ["g", "id"]).withColumn(
            "task", F.spark_partition_id()
        )

    doubled_df = skewed_df.withColumn("double", 2 * F.col("id"))
    joined_df = colocation.compute_colocated(
        [skewed_df, doubled_df], "g", join_with_partition_id
    )
    correct_count = F.count_distinct(F.when(F.expr("double = 2 * id"), F.col("id")))
    assert joined_df.agg(F.count("*"), correct_count).first() == (450_000, 450_000)
    partitions_per_group = dict(
        joined_df.groupBy("g").agg(F.count_distinct("task")).collect()
    )
    assert partitions_per_group.pop("hot") == 8 and set(
        partitions_per_group.values()
    ) == {1}


@pytest.mark.usefixtures("as_if_large")
def test_matching_shuffles_each_side_once_and_is_unaffected_by_surname_skew(
    spark, tmp_path, monkeypatch, count_shuffles
):
    # All people and businesses in this test are fictional.
    names = [
        f"{first_name} {surname}"
        for surname in ("Hem", "Awl")
        for first_name in ("Ada", "Amy", "Zoe")
    ]
    people = [
        {"row_id": n, "name": name, "name_id": name} for n, name in enumerate(names)
    ]
    listing_names = [*names, "A. Hem", "Miss Hem", None]
    listings = [{"name": name, "city": "Aton", "year": 1845} for name in listing_names]
    ads = [
        {
            **listings[n % 2 + 6],
            "row_id": n,
            "year": 400 + n // 2,
            "name_id": names[n % 2 + 1],
        }
        for n in range(3000)
    ]
    input_dir = make_inputs(tmp_path, people=people, listings=listings, ads=ads)
    shuffle_counts = []

    def checkpoint_spy(df):
        shuffle_counts.append(count_shuffles(df))
        return checkpoint(df)

    monkeypatch.setattr(colocation, "checkpoint", checkpoint_spy)
    colocated_matches = match_listings_to_people(spark, input_dir).collect()
    # With broadcast joins disabled, joining people to their first names adds two shuffles.
    assert shuffle_counts == [2 + 2]
    expected = {**dict(zip(names, range(6))), "A. Hem": 1, "Miss Hem": 2, None: None}
    assert {row.name: row.person_row_id for row in colocated_matches} == expected

    monkeypatch.setattr(colocation, "_ROWS_PER_TASK", 1000)
    assert_same_rows(match_listings_to_people(spark, input_dir), colocated_matches)
    assert len(shuffle_counts) == 3
