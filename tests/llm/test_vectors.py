"""Test the epsilon grid order join against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordlens.llm.dedup.vectors import link_similar_vectors
from tests.llm.corpora import brute_force_components
from tests.support import assert_same_rows, frame

SCHEMA = "vec_id long, embedding array<double>, label int"
EDGE_CASE_ROWS = [
    (-1, None, 0),
    (-2, [], 0),
    (-3, [0.0] * 3, 0),
    (-4, [0.0] * 3, 0),
    (-5, [1.0, None, 0.0], 0),
    (-6, [1.0, math.nan, 0.0], 0),
    (-7, [math.inf, 0.0, 0.0], 0),
    (-8, [1.0, 0.0, 0.0], None),
    (-9, [1.0, 0.0, 0.0], None),
    (-10, [1.0, 0.0], 0),
    (-11, [2.0, 0.1], 0),
    (None, None, None),
    (-12, [1e300, 1e299, 0.0], 7),
    (-13, [1e-300, 0.0, 0.0], 7),
    (None, [1.0, 0.0, 0.0], 7),
    (-14, [0.0, 1.0, 0.0], 7),
    (-14, [0.0, 1.0, 0.0], 7),
    (-14, [0.0, 0.0, 1.0], 7),
    (-15, [1.0] * 3000, 7),
    (-16, [1.5] * 3000, 7),
]


def brute_force_clusters(rows, threshold):
    def normalize(vector):
        if (
            vector
            and None not in vector
            and 0 < (norm := math.hypot(*vector)) < math.inf
        ):
            return [x / norm for x in vector]
        return None

    def is_linked(left, right):
        (a, label_a), (b, label_b) = left, right
        is_comparable = (
            a and b and len(a) == len(b) and label_a is not None and label_a == label_b
        )
        return is_comparable and sum(x * y for x, y in zip(a, b)) >= threshold

    ids = [row[0] for row in rows]
    components = brute_force_components(
        ids, [(normalize(row[1]), row[2]) for row in rows], is_linked
    )
    return [
        (vec_id, n_links, min_id, vec_id == min_id)
        for vec_id, (n_links, min_id) in zip(ids, components)
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("threshold", "block_rows"), [(0.93, 1024), (0.995, 5)])
def test_links_and_components_match_brute_force_on_edge_cases(
    spark, threshold, block_rows
):
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(450, 3))
    clustered = 1 + rng.normal(size=(150, 3)) / 20
    vectors = [*scattered.tolist(), *clustered.tolist(), *[[1.0, 1.0, 1.0]] * 100]
    rows = EDGE_CASE_ROWS + [
        (n, vector, int(n % 4 == 0)) for n, vector in enumerate(vectors)
    ]
    colliding_columns = {
        name: F.lit(1) for name in ("node", "group", "kept", "fingerprint", "at")
    }
    vectors_df = frame(spark, SCHEMA, rows).withColumns(colliding_columns)
    linked_df = link_similar_vectors(vectors_df, threshold, block_rows=block_rows)
    assert_same_rows(linked_df, brute_force_clusters(rows, threshold))


def test_cosine_similarity_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [3.0, 4.0], 0), (3, [3.0, -4.001], 0)]
    linked_df = link_similar_vectors(
        frame(spark, SCHEMA, rows), threshold=0.6, block_rows=1
    )
    assert_same_rows(linked_df, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_empty_input_returns_no_rows(spark):
    assert link_similar_vectors(frame(spark, SCHEMA, [])).collect() == []
