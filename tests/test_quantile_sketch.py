"""Test the weighted quantile sketch's rank error bound at every value, including after merges."""

import math

import numpy as np
import pytest

from recordlens.operators.quantile_sketch import (
    merge_sketches,
    query_sketch_quantiles,
    build_sketches,
)
from recordlens.sources.scratch import checkpoint
from tests.support import assert_same_rows, frame


def assert_within_bound(sketch, pdf, rank_error):
    exact_weights = pdf.groupby("value").weight.sum()
    values, weights = map(np.array, zip(*sketch.points))
    estimated_ranks = np.append(0, weights.cumsum())[
        np.searchsorted(values, exact_weights.index, side="right")
    ]
    assert sketch.n == exact_weights.sum() == weights.sum() and set(values) <= set(
        exact_weights.index
    )
    assert (
        np.abs(estimated_ranks - exact_weights.cumsum()).max()
        <= sketch.error
        <= rank_error * sketch.n
    )


def test_built_and_merged_sketches_respect_error_and_size_bounds(spark):
    df = spark.range(0, 300_000, numPartitions=7).selectExpr(
        "if(id % 3 = 0, NULL, id % 7) AS kind",
        "double(if(id % 2 = 0, id, hash(id) % 5000)) AS value",
        "if(id % 50000 = 1, 100000, 1 + id % 9) AS weight",
    )
    pdf = df.toPandas()
    sketches = checkpoint(build_sketches(df, ["kind"], "value", "weight", 0.01))
    assert sketches.count() == 8
    for sketch in sketches.collect():
        group_mask = pdf.kind.isna() if sketch.kind is None else pdf.kind == sketch.kind
        assert_within_bound(sketch, pdf[group_mask], 0.01)
        assert len(sketch.points) <= 202
    (merged,) = merge_sketches(sketches, [], 0.01, at_once=3).collect()
    assert_within_bound(merged, pdf, 0.01)
    assert len(merged.points) <= 802


def test_small_groups_are_exact_and_invalid_rows_are_skipped(spark):
    invalid_rows = [("a", None, 1), ("a", math.nan, 1), ("a", 0.0, 0)]
    invalid_rows += [("b", math.inf, 1), ("b", 1.0, None)]
    valid_rows = [("a", 3.0, 2), ("a", 1.0, 1), ("a", 2.0, 4), ("a", 3.0, 3)]
    df = frame(
        spark, "kind string, value double, weight long", invalid_rows + valid_rows
    )
    sketches = build_sketches(df, ["kind"], "value", "weight", 0.001)
    quantiles = query_sketch_quantiles(
        sketches, ["kind"], {"least": 0, "half": 0.5, "more": 0.51, "most": 1}
    )
    assert_same_rows(quantiles, [("a", 10, 1.0, 2.0, 3.0, 3.0)])
    with pytest.raises(ValueError, match="rank_error"):
        build_sketches(df, ["kind"], "value", None, 0)
