"""Tests that evaluate the models on held-out data."""

import math
import random
from collections import Counter, defaultdict
from functools import partial
from itertools import product

import pytest
from pyspark.sql import functions as F

from recordlens.operators.classify import predict_labels
from recordlens.plans.identities.links import correct_labels
from recordlens.plans.models import gaps, jobs
from recordlens.plans.models.matching import match_entries
from recordlens.settings import DEFAULT_STUDY
from recordlens.sources.tables import read_table, read_tables
from tests.support import (
    assert_same_rows,
    frame,
    read_input_rows,
    make_inputs,
    to_sorted_tuples,
)

CLASSIFIERS = [
    (jobs.classify_ad_type, "ads", "ad_type"),
    (jobs.predict_confidence, "people", "confidence"),
]


@pytest.mark.parametrize(("job", "table", "label"), CLASSIFIERS)
def test_classifiers_beat_majority_class_baseline(spark, sample, job, table, label):
    predictions = job(spark, sample).toPandas()
    train, test = (
        predictions[predictions.split == split] for split in ("train", "test")
    )
    assert (test.row_id % 5 == 0).all() and (train.row_id % 5 != 0).all()
    baseline = (test[label] == train[label].mode()[0]).mean()
    assert (test[label] == test.predicted).mean() >= baseline + 0.12


@pytest.mark.parametrize(("job", "table", "label"), CLASSIFIERS)
def test_every_row_gets_a_label_from_training_set(spark, any_inputs, job, table, label):
    rows = job(spark, any_inputs).collect()
    row_ids = [row["row_id"] for row in read_input_rows(any_inputs, table)]
    assert sorted(row.row_id for row in rows) == sorted(row_ids)
    assert {row.predicted for row in rows} <= {
        row[label] for row in rows if row.split == "train"
    }


def test_classifier_learns_thousands_of_labels_from_unique_tokens(spark, tmp_path):
    ads = [
        {
            "row_id": 5 * class_id + offset,
            "ad_type": f"kind {class_id}",
            "additional_details": f"a w{class_id}",
        }
        for class_id in range(5000)
        for offset in (0, 1)
    ]
    predictions_df = jobs.classify_ad_type(spark, make_inputs(tmp_path, ads=ads))
    assert_same_rows(
        predictions_df.groupBy(F.expr("ad_type = predicted")).count(),
        [(True, len(ads))],
    )


def test_predicts_highest_scoring_label_even_if_not_top_for_any_token(spark):
    rng = random.Random(1)
    examples = [(["a"], "A", 500), (["b"], "B", 500), (["a", "b"], "both", 300)]
    for class_id in rng.choices(range(12), k=300):
        tokens = sorted({f"w{class_id + rng.randrange(8)}" for _ in range(4)})
        examples.append((tokens, f"kind {class_id}", 1 + 60 // (1 + class_id % 4) ** 2))
    counts_by_label = defaultdict(Counter)
    for tokens, label, weight in examples:
        counts_by_label[label].update(dict.fromkeys(["", *tokens], weight))
    corpus_counts = sum(counts_by_label.values(), Counter())

    def score(tokens, label):
        token_counts = counts_by_label[label]
        smoothed_counts = [
            token_counts[token] + 100 * corpus_counts[token] / corpus_counts.total()
            for token in ["", *tokens]
        ]
        return token_counts[""] * math.prod(
            count / (token_counts.total() + 100) for count in smoothed_counts
        )

    train_df = frame(spark, "tokens array<string>, kind string, weight long", examples)
    rows = predict_labels(train_df, train_df, "kind").collect()
    assert [row.predicted for row in rows if row.kind == "both"] == ["both"]
    expected = [
        max(sorted(counts_by_label), key=partial(score, row.tokens)) for row in rows
    ]
    assert [row.predicted for row in rows] == expected


def test_birth_year_estimates_beat_mean_baseline(spark, sample):
    predictions = jobs.estimate_birth_years(spark, sample).toPandas()
    train, test = (
        predictions[predictions.split == split] for split in ("train", "test")
    )
    baseline = (test.birth_year - train.birth_year.mean()).abs().mean()
    assert (test.birth_year - test.estimate).abs().mean() <= 0.75 * baseline


def test_birth_year_estimates_are_finite(spark, any_inputs):
    rows = jobs.estimate_birth_years(spark, any_inputs).collect()
    assert all(math.isfinite(row.estimate) for row in rows)


@pytest.mark.parametrize(
    ("propose", "table", "column", "other_value"),
    [
        (gaps.propose_ad_types, "ads", "ad_type", "Never seen"),
        (gaps.propose_confidence, "people", "confidence", "low"),
        (
            partial(gaps.propose_birth_years, study=DEFAULT_STUDY),
            "people",
            "birth_date",
            "1700",
        ),
    ],
)
def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, sample, propose, table, column, other_value
):
    df = read_table(spark, sample, table)
    relabelled = F.when(F.col("row_id") % 5 == 0, other_value).otherwise(F.col(column))
    before_df = propose(df)
    after_df = propose(df.withColumn(column, relabelled).repartition(7))
    prediction_columns = ["row_id", before_df.columns[-1]]
    assert to_sorted_tuples(before_df.select(prediction_columns)) == to_sorted_tuples(
        after_df.select(prediction_columns)
    )


@pytest.mark.parametrize(
    ("labelled_row", "expected"), [(5, [None] * 3), (1, ["A", "low", 1800.0])]
)
def test_models_handle_zero_or_one_training_row(
    spark, tmp_path, labelled_row, expected
):
    person = {"ad_date": "1830", "birth_date": "1800", "confidence": "low"}
    input_dir = make_inputs(
        tmp_path,
        ads=[{"row_id": labelled_row, "ad_type": "A"}, {"row_id": 2}],
        people=[{"row_id": labelled_row, **person}, {"row_id": 2, "ad_date": "1830"}],
    )
    model_jobs = (
        jobs.classify_ad_type,
        jobs.predict_confidence,
        jobs.estimate_birth_years,
    )
    assert [
        job(spark, input_dir).where("row_id = 2").first()[-1] for job in model_jobs
    ] == expected


def test_matching_identifies_advertisers_of_held_out_ads(spark, sample):
    people_df = read_table(spark, sample, "people")
    ads_df = correct_labels(*read_tables(spark, sample, "ads", "name_fixes"))
    is_held_out = F.pmod(F.xxhash64("name_id"), F.lit(3)) == 0
    entries_df = ads_df.where(
        is_held_out & ~F.col("name_id").contains("; ")
    ).selectExpr(
        "name", "address AS street_address", "city", "year", "name_id AS truth"
    )
    matches = match_entries(
        entries_df, people_df, ads_df.where(~is_held_out), DEFAULT_STUDY
    ).toPandas()
    # Labels can be misspelt in either table, so compare the numeric suffix unique to each person.
    is_correct = (
        matches.name_id.str.extract(r"(\d+)")[0]
        == matches.truth.str.extract(r"(\d+)")[0]
    )
    assert is_correct[matches.status == "matched"].mean() > 0.9
    assert is_correct[matches.truth.isin(people_df.toPandas().name_id)].mean() > 0.85


def test_matching_disambiguates_relatives(spark, tmp_path):
    location = {"address": "1 Mill St", "city": "Quillbury"}
    people = [
        {
            "row_id": 1,
            "name": "Ada B. Hem Awl",
            "spouse": "Eli Awl",
            "name_id": "Hem AB",
            **location,
        },
        {"row_id": 2, "name": "Ada B. Hem Awl?", "name_id": "Hem AB", **location},
        {"row_id": 3, "name": 'Ann "Nan" Hem', "spouse": "Job Last (1st)", **location},
        {"row_id": 4, "name": "Amy Hem", "address": "9 Kiln St", "city": "Quillbury"},
    ]
    expected = [
        ("Ada Hem", "1 Mill St", "matched", 1),
        ("A.B. Hem", None, "matched", 1),
        ("Mrs. Awl", "1 Mill St", "matched", 1),
        ("Mrs. A. Last", None, "matched", 3),
        ("Hem A", "9  kiln st", "matched", 4),
        ("Miss Hem", "1 Mill St", "ambiguous", None),
        ("Zoe Hem", "1 Mill St", "no_candidate", None),
        (None, "1 Mill St", "no_candidate", None),
    ]
    listings = [
        {"name": n, "street_address": a, "city": "Quillbury"} for n, a, _, _ in expected
    ]
    input_dir = make_inputs(tmp_path, people=people, listings=listings)
    matched_df = jobs.match_listings_to_people(spark, input_dir)
    assert_same_rows(
        matched_df.select("name", "street_address", "status", "person_row_id"), expected
    )


def test_matching_learns_from_labels_of_ads_with_same_name_and_address(spark, tmp_path):
    surnames = [f"Hem{letter}" for letter in "abcdefghijklmnopqrst"]
    people = [
        {
            "row_id": row_id,
            "name": f"{given_name} {surname}",
            "name_id": f"{surname} {given_name} {row_id * 37}",
        }
        for row_id, (surname, given_name) in enumerate(
            product(surnames, ["Ada", "Zoe"])
        )
    ]
    location = {
        "city": "Quillbury",
        "address": "1 Mill St",
        "street_address": "1 Mill St",
    }
    listings = [
        {"name": f"Miss {surname}", "year": 1845, **location} for surname in surnames
    ]
    # Each listing belongs to the second sister. One label is unknown; another has a synthetic typo.
    labels = [
        "Unknown X",
        people[3]["name_id"][1:],
        *(p["name_id"] for p in people[5::2]),
    ]
    ads = [
        {**listing, "row_id": row_id, "year": year, "name_id": label}
        for row_id, ((listing, label), year) in enumerate(
            product(zip(listings, labels), [1843, 1844])
        )
    ]
    input_dir = make_inputs(tmp_path, people=people, listings=listings, ads=ads)
    matched_df = jobs.match_listings_to_people(spark, input_dir).where(
        "status = 'matched'"
    )
    assert_same_rows(
        matched_df.select("person_row_id"),
        [[row_id] for row_id in range(3, len(people), 2)],
    )


def test_matching_deduplicates_ads_when_inferring_honorifics(spark, tmp_path):
    names = ["Eli Hem", "Ada Hem", "Eli Awl", "Ada Awl"]
    people = [
        {"row_id": n, "name": name, "name_id": name} for n, name in enumerate(names)
    ]
    # An ad with a synthetic misprint appears three times, and two distinct ads contradict it.
    conflicting_ads = [("Mrs. Odd", 0, 1840)] * 3 + [
        ("Mr. Hem", 0, 1842),
        ("Mr. Hem", 0, 1844),
    ]
    ads = [
        {"row_id": row_id, "name": name, "name_id": names[person_index], "year": year}
        for row_id, (name, person_index, year) in enumerate(
            [*conflicting_ads, ("Miss Hem", 1, 1842)]
        )
    ]
    input_dir = make_inputs(
        tmp_path, people=people, ads=ads, listings=[{"name": "Mr. Awl"}]
    )
    matched_df = jobs.match_listings_to_people(spark, input_dir)
    assert_same_rows(
        matched_df.select("status", "person_name"), [("matched", "Eli Awl")]
    )


def test_matching_preserves_all_listings(spark, any_inputs):
    listings_df = read_table(spark, any_inputs, "listings")
    matched_df = jobs.match_listings_to_people(spark, any_inputs)
    assert_same_rows(matched_df.select(listings_df.columns), listings_df)
