"""Check ordering, quantiles and densities against plain Python, with groups spanning partitions."""

import math
import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordlens.operators.density import estimate_kernel_density
from recordlens.operators.ordering import (
    count_changes,
    add_row_number,
    get_row_at_rank,
    add_running_total,
)
from recordlens.operators.summaries import (
    describe,
    get_top_labels,
    min_max_scale,
    value_counts,
)
from tests.support import assert_same_rows, frame

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def events():
    rng = random.Random(1)
    groups = [rng.choice(["hot", None, str(rng.randrange(30))]) for _ in range(900)]
    return [(group, time, rng.randrange(3)) for time, group in enumerate(groups)]


def group_events(events):
    sorted_events = sorted(events, key=lambda event: (str(event[0]), event[1]))
    return {
        group: list(rows)
        for group, rows in groupby(sorted_events, key=lambda event: event[0])
    }


@pytest.mark.parametrize("rows_per_task", [1, 1000])
def test_per_group_and_global_row_numbers(spark, events, rows_per_task):
    df = frame(spark, "g string, t int, v int", events[::-1])
    assert_same_rows(
        add_running_total(df, "g", ["t"], F.lit(1), "n", rows_per_task),
        [
            (*event, n)
            for group in group_events(events).values()
            for n, event in enumerate(group, 1)
        ],
    )
    assert_same_rows(
        add_row_number(df, ["t"], "n"), [(*event, event[1] + 1) for event in events]
    )


@pytest.mark.parametrize("rows_per_task", [0, 1000])
def test_get_row_at_rank_returns_nth_row(spark, events, rows_per_task):
    df = frame(spark, "g string, t int, v int", events[::-1])
    for rank in (1, 457, len(events)):
        assert (
            tuple(get_row_at_rank(df, ["t"], rank, rows_per_task)) == events[rank - 1]
        )


@pytest.mark.parametrize("rows_per_task", [1, 1000])
def test_changes_are_counted_across_partitions(spark, events, rows_per_task):
    df = frame(spark, "g string, t int, v int", events[::-1])
    assert_same_rows(
        count_changes(df, "g", ["t"], "v", "n", rows_per_task),
        [
            (g, sum(a[2] != b[2] for a, b in pairwise(rows)))
            for g, rows in group_events(events).items()
        ],
    )


@pytest.mark.parametrize("groups", [3, 300])
def test_ordering_handles_few_or_many_groups_exceeding_rows_per_task(spark, groups):
    group_size = 600_000 // groups
    df = spark.range(600_000).selectExpr(
        f"nullif(id % {groups}, 0) AS g",
        f"id DIV {groups} AS t",
        f"id DIV {10 * groups} AS v",
    )
    numbered_df = add_running_total(df, "g", ["t"], F.lit(1), "n", rows_per_task=500)
    assert numbered_df.filter("n = t + 1").count() == 600_000
    changes_df = count_changes(df, "g", ["t"], "v", "n", rows_per_task=500)
    assert_same_rows(
        changes_df, [(group or None, group_size // 10 - 1) for group in range(groups)]
    )


def test_top_labels_break_ties_by_code_point(spark):
    counts_df = frame(
        spark, "g int, label string, n int", [(1, "a", 2), (1, "Z", 2), (1, "A", 1)]
    )
    assert_same_rows(get_top_labels(counts_df, ["g"], "label"), [(1, "Z", 2)])


def test_min_max_scale_maps_constant_values_to_midpoint(spark):
    df = frame(spark, "v int", [[3], [3], [None]])
    assert_same_rows(
        min_max_scale(df, "v", "shade"), [(3, 0.5), (3, 0.5), (None, None)]
    )


@pytest.fixture(scope="module")
def samples():
    rng = random.Random(2)
    return {
        "smooth": [rng.gauss(30, 9) for _ in range(700)],
        "coarse": [float(rng.randrange(20, 24)) for _ in range(301)],
        "mostly equal": [5.0] * 20 + [6.0, 90.0],
        "all equal": [-0.1] * 7,
        "all zero": [0.0, -0.0],
        "pair": [1.0, 2.0],
        None: [1e-3, 2e-3, 4e-3],
    }


def samples_to_df(spark, samples):
    invalid_rows = [("smooth", value) for value in (None, math.nan, math.inf)]
    valid_rows = [
        (group, value) for group, values in samples.items() for value in values
    ]
    return frame(spark, "g string, v double", valid_rows + invalid_rows)


@pytest.mark.parametrize("values_per_task", [10, 10_000])
def test_quantiles_are_exact(spark, samples, values_per_task):
    probabilities = {"p0": 0.0, "p10": 0.1, "p50": 0.5, "p100": 1.0}
    counts_df = value_counts(samples_to_df(spark, samples), "g", "v")
    stats_df = describe(counts_df, "g", probabilities, values_per_task)
    assert_same_rows(
        stats_df.select("g", "n", "mean", "sd", *probabilities),
        [
            (
                g,
                len(v),
                np.mean(v),
                np.std(v, ddof=1),
                *np.quantile(v, [*probabilities.values()]),
            )
            for g, v in samples.items()
        ],
    )


def exact_density_curve(values, grid):
    sd = np.std(values, ddof=1) if len(set(values)) > 1 else 0
    iqr = np.subtract(*np.quantile(values, [0.75, 0.25]))
    bandwidth = (
        0.9 * (min(sd, iqr / 1.34) or sd or abs(values[0]) or 1) * len(values) ** -0.2
    )
    z = np.subtract.outer(grid, values) / bandwidth
    density = np.exp(-z * z / 2).mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
    return bandwidth, np.where(density < 1e-12, 0.0, density)


def test_shared_density_grid_ignores_singleton_groups(spark, samples):
    df = samples_to_df(spark, {**samples, "lone": [500.0]})
    grid = -10 + np.arange(512) * 100 / 511
    expected = []
    for group, values in samples.items():
        bandwidth, density = exact_density_curve(values, grid)
        expected += [
            (group, len(values), i, grid[i], bandwidth, density[i]) for i in range(512)
        ]
    assert_same_rows(estimate_kernel_density(df, "g", "v", span=(-10, 60)), expected)


def test_zero_width_grid_repeats_peak_density(spark):
    density_df = estimate_kernel_density(
        samples_to_df(spark, {"g": [7.0, 7.0]}), "g", "v"
    )
    peak = exact_density_curve([7.0, 7.0], [7.0])[1][0]
    assert_same_rows(density_df.select("x", "density"), [(7.0, peak)] * 512)


def test_binned_density_error_is_within_one_percent_of_peak(spark, samples):
    rows = estimate_kernel_density(
        samples_to_df(spark, samples), "g", "v", bins_per_bandwidth=32
    ).collect()
    for group, values in samples.items():
        grid, density = zip(*((row.x, row.density) for row in rows if row.g == group))
        exact = exact_density_curve(values, grid)[1]
        assert np.abs(exact - density).max() <= 0.01 * exact.max() + 1e-9
