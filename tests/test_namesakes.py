"""Tests for statistics over a very common name with too many person-marriage pairs to enumerate."""

from bisect import bisect_left, bisect_right
from calendar import monthrange
from datetime import date, timedelta
from functools import partial
from itertools import product

import numpy as np
import pytest

from recordlens.plans.charts.figures import curves_of_married
from recordlens.plans.lives.ages import (
    materialize_ages_and_marriages,
    common_names,
    marriage_ages,
)
from recordlens.plans.lives.measures import compute_years_to_marriage
from recordlens.plans.lives.statistics import (
    medians_and_means,
    summarize_event_order_by_decade,
    compute_quartiles,
)
from recordlens.settings import DEFAULT_STUDY
from tests.support import assert_same_rows, frame, max_partition_fraction

BIRTH_YEARS = range(1300, 1800)
AD_YEARS = range(1600, 2000)
WEDDING_YEARS = range(1810, 1830)
NUM_PERSONS = len(BIRTH_YEARS) * len(AD_YEARS)


@pytest.fixture(scope="module")
def namesakes(spark):
    """Age and marriage tables for 200,000 people with one name, which join to 40 billion pairs."""
    people_df = spark.range(NUM_PERSONS).selectExpr(
        "'Mary Hem' AS name",
        f"string({BIRTH_YEARS.start} + id DIV {len(AD_YEARS)}) AS birth_date",
        f"string({AD_YEARS.start} + id % {len(AD_YEARS)}) AS ad_date",
        "concat('Spouse ', id) AS spouse",
        f"string({WEDDING_YEARS.start} + id % {len(WEDDING_YEARS)}) AS marriage_date",
        "string(NULL) AS ad_id",
    )
    return materialize_ages_and_marriages(people_df, DEFAULT_STUDY)


@pytest.mark.usefixtures("as_if_large")
def test_medians_and_means(namesakes):
    expected = []
    for year_ranges in [
        (BIRTH_YEARS, WEDDING_YEARS),
        (BIRTH_YEARS, AD_YEARS),
        (AD_YEARS, WEDDING_YEARS),
    ]:
        year_diffs = [end - start for start, end in product(*year_ranges)]
        expected += [np.median(year_diffs), np.mean(year_diffs)]
    assert_same_rows(medians_and_means(*namesakes), [expected])


def test_every_pair_is_counted(namesakes):
    decades = summarize_event_order_by_decade(*namesakes).collect()
    assert (
        sum(row.ad_first + row.same_day + row.marriage_first for row in decades)
        == NUM_PERSONS**2
    )
    assert_same_rows(
        curves_of_married(*namesakes).select("measure", "n").distinct(),
        [("age_ad", NUM_PERSONS**2), ("age_marriage", NUM_PERSONS**2)],
    )


def age(born, day):
    months = 12 * (day.year - born.year) + day.month - born.month - (day.day < born.day)
    year, month = divmod(12 * born.year + born.month - 1 + months, 12)
    last_whole_month = date(
        year, month + 1, min(born.day, monthrange(year, month + 1)[1])
    )
    return months / 12 + (day - last_whole_month).days / 365.25


def test_quartiles_of_many_distinct_dates_are_within_rank_error_without_cross_join(
    spark,
):
    num_persons = 20_000
    rng = np.random.default_rng(1)
    birth_dates, marriage_dates = (
        sorted(
            date(year, 1, 1) + timedelta(int(offset))
            for offset in rng.permutation(30_000)[:num_persons]
        )
        for year in (1700, 1790)
    )
    rows = [
        (
            "Mary Hem",
            f"{birth_date:%d %B %Y}",
            None,
            f"Spouse {i}",
            f"{marriage_date:%d %B %Y}",
            None,
        )
        for i, (birth_date, marriage_date) in enumerate(
            zip(birth_dates, marriage_dates)
        )
    ]
    columns = "name birth_date ad_date spouse marriage_date ad_id".split()
    people_df = frame(spark, ", ".join(f"{column} string" for column in columns), rows)
    tables = materialize_ages_and_marriages(people_df, DEFAULT_STUDY)
    assert (
        compute_years_to_marriage(*tables, "age_marriage", rank_error=0.001).count()
        < 1_000_000
    )

    for row in compute_quartiles(*tables).filter("measure = 'age_marriage'").collect():
        lower_rank, upper_rank = (
            sum(
                bisect_fn(marriage_dates, row.estimate, key=partial(age, birth_date))
                for birth_date in birth_dates
            )
            / row.n
            for bisect_fn in (bisect_left, bisect_right)
        )
        assert (
            row.n == num_persons**2
            and lower_rank - 0.001 <= row.percent / 100 <= upper_rank + 0.001
        )


def compute_life_events(spark, name_expr):
    """Return ages and marriages for 3,000 synthetic people with distinct dates, each duplicated."""
    people_df = spark.range(6000).selectExpr("id DIV 2 AS n")
    people_df = people_df.selectExpr(
        f"{name_expr} AS name",
        "date_format(date_add(DATE '1790-01-01', int(n)), 'd MMMM yyyy') AS birth_date",
        "if(n % 2 = 0, '1830', NULL) AS ad_date",
        "concat('Spouse ', n) AS spouse",
        "date_format(date_add(DATE '1820-01-01', int(n)), 'd MMMM yyyy') AS marriage_date",
        "string(NULL) AS ad_id",
    )
    return materialize_ages_and_marriages(people_df, DEFAULT_STUDY)


@pytest.mark.usefixtures("as_if_large")
def test_precomputed_common_names_mitigate_skew_in_both_joins(spark):
    tables = compute_life_events(
        spark, "CASE n % 3 WHEN 0 THEN 'Mary Hem' WHEN 1 THEN string(n) END"
    )
    common_names_df = common_names(*tables)
    assert_same_rows(common_names_df.select("name"), [["Mary Hem"]])
    years_to_marriage_df = compute_years_to_marriage(
        *tables, "age_marriage", common=common_names_df
    )
    for pairs_df in (marriage_ages(*tables, common_names_df), years_to_marriage_df):
        assert pairs_df.count() == 1000**2 + 1000
        assert max_partition_fraction(pairs_df) < 0.5
    assert_same_rows(
        medians_and_means(*tables, common_names_df), medians_and_means(*tables)
    )


def test_joins_do_not_rescan_inputs_when_no_common_names_are_found(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    tables = [
        df.mapInArrow(count_rows, df.schema)
        for df in compute_life_events(spark, "string(n)")
    ]
    common_names_df = common_names(*tables)
    joined_dfs = marriage_ages(*tables, common_names_df), compute_years_to_marriage(
        *tables, "age_marriage", common=common_names_df
    )
    assert rows_scanned.value == 2 * 3000
    assert [pairs_df.count() for pairs_df in joined_dfs] == [3000, 3000]
