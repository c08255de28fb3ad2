"""Tests that the approximate jobs stay within their documented error bounds."""

import math

import pytest

from recordlens.plans.charts.jobs import age_density_by_decade_approx
from recordlens.plans.lives.jobs import (
    age_quantiles_approx,
    age_quartiles_by_decade_approx,
)
from recordlens.plans.towns.jobs import advertisers_per_town_approx
from tests.support import run_sql_definition, to_sorted_tuples


def test_quartiles_are_within_rank_error(spark, any_inputs):
    estimates = to_sorted_tuples(age_quantiles_approx(spark, any_inputs))
    assert len({row[:2] for row in estimates}) == len(estimates) == 9
    ages = run_sql_definition("ages_at_ad", any_inputs)
    marriages = run_sql_definition("first_marriages", any_inputs)
    for measure, percent, n, estimate in estimates:
        source = ages if measure == "age_ad" else marriages
        values = sorted(source[measure].drop_null().to_pylist())
        assert n == len(values)
        if not values:
            assert estimate is None
            continue
        min_rank = max(math.floor((percent / 100 - 0.001) * n), 1)
        max_rank = min(math.ceil((percent / 100 + 0.001) * n) + 1, n)
        assert values[min_rank - 1] - 1e-9 <= estimate <= values[max_rank - 1] + 1e-9


def test_density_by_decade_is_within_one_percent_of_peak(spark, any_inputs):
    query = """
        SELECT curve::INT, i, n, x, density, max(density) OVER (PARTITION BY curve)
        FROM result WHERE chart = 'decades'
    """
    exact = to_sorted_tuples(run_sql_definition("exact_curves", any_inputs, query))
    estimated = to_sorted_tuples(age_density_by_decade_approx(spark, any_inputs))
    assert len(estimated) == len(exact)
    for (*point, density), (*exact_point, exact_density, peak) in zip(estimated, exact):
        assert point == pytest.approx(exact_point, rel=1e-9)
        assert density >= 0 and abs(density - exact_density) <= 0.01 * peak + 1e-9


def test_advertiser_counts_are_within_tolerance(spark, any_inputs):
    exact = to_sorted_tuples(run_sql_definition("exact_advertisers", any_inputs))
    estimated = to_sorted_tuples(advertisers_per_town_approx(spark, any_inputs))
    for (*town_key, estimate), (*exact_town_key, exact_count) in zip(
        estimated, exact, strict=True
    ):
        assert town_key == exact_town_key
        assert abs(estimate - exact_count) <= max(1, 0.03 * exact_count)


def test_quartiles_by_decade_and_overall_are_within_rank_error(spark, any_inputs):
    query = "SELECT year(ad_date_format) // 10 * 10, age_ad FROM result WHERE age_ad IS NOT NULL"
    ages = to_sorted_tuples(run_sql_definition("ages_at_ad", any_inputs, query))
    rows = age_quartiles_by_decade_approx(spark, any_inputs).collect()
    decades = {decade for decade, _ in ages} | {None for _ in ages}
    assert sorted((row.decade for row in rows), key=str) == sorted(decades, key=str)
    for row in rows:
        values = sorted(age for decade, age in ages if row.decade in (decade, None))
        assert row.n == len(values)
        for percent in (25, 50, 75):
            min_rank, max_rank = (
                math.ceil((percent / 100 + offset) * row.n)
                for offset in (-0.001, 0.001)
            )
            assert (
                values[min_rank - 1] - 1e-9
                <= row[f"p{percent}"]
                <= values[max_rank - 1] + 1e-9
            )
