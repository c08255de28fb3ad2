"""Check weighted mode imputation against a plain Python reference implementation."""

import random
from collections import Counter

import pytest

from recordlens.operators import votes
from tests.support import assert_same_rows, frame

SCHEMA = "key long, weight long, family string, town string, a string, b string"
CONTEXTS = [["family", "town"], ["family"]]


@pytest.mark.usefixtures("as_if_large")
def test_imputation_uses_one_shuffle_for_all_columns_and_contexts(
    spark, count_shuffles
):
    df = frame(
        spark,
        SCHEMA,
        [(1, 1, "Hem", "Aton", "x", None), (2, 1, "Hem", None, None, "y")],
    )
    assert (
        count_shuffles(
            votes.impute_by_weighted_mode(df, "key", "weight", ["a", "b"], CONTEXTS)
        )
        == 1
    )


@pytest.mark.parametrize("rows_per_task", [100_000, 500])
def test_imputation_matches_reference_for_small_and_large_groups(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(votes, "_ROWS_PER_TASK", rows_per_task)
    choice = random.Random(1).choice
    keys = [None, *map(str, range(400))]
    values = [None, None, None, "x", "y", "z"]
    rows = [
        (
            n,
            choice([1, 2]),
            choice(["Hem", choice(keys)]),
            choice(keys),
            choice(values),
            choice(values),
        )
        for n in range(3000)
    ]

    def get_weighted_mode(row, col_index):
        for context in (slice(2, 4), slice(2, 3)):
            weights = Counter()
            for other in rows:
                if other[col_index] and other[context] == row[context]:
                    weights[other[col_index]] += other[1]
            if weights:
                return min(weights, key=lambda value: (-weights[value], value))
        return None

    expected = [
        (*row[:4], *[row[c] or get_weighted_mode(row, c) for c in (4, 5)])
        for row in rows
    ]
    imputed_df = votes.impute_by_weighted_mode(
        frame(spark, SCHEMA, rows), "key", "weight", ["a", "b"], CONTEXTS
    )
    assert_same_rows(imputed_df, expected)
