"""Test partial date parsing and calendar arithmetic."""

import calendar
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recordlens.functions.dates import (
    calendar_period,
    date_precision,
    parse_partial_date,
    years_between,
)
from recordlens.operators.cleaning import compute_once
from tests.support import frame

PARSEABLE_DATES = {
    "9 April 1802": (date(1802, 4, 9), "day"),
    "09/APR./1802": (date(1802, 4, 9), "day"),
    " (9,\tapril_1802?) ": (date(1802, 4, 9), "day"),
    "29 Feb 1804": (date(1804, 2, 29), "day"),
    "10 October 1582": (date(1582, 10, 10), "day"),
    "Sep. 1802": (date(1802, 9, 1), "month"),
    "1802\n": (date(1802, 1, 1), "year"),
    "0001": (date(1, 1, 1), "year"),
}
UNREADABLE = [
    None,
    "",
    "-",
    "abt 1802",
    "May 3, 1802",
    "31 June 1802",
    "29 February 1800",
    "0 May 1802",
    "100 May 1802",
    "9 4 1802",
    "Sept 1802",
    "9April 1802",
    "802",
    "18020",
    "0000",
    "1802\u00a0",
    "ſep 1802",
    "１８０２",
]


def test_parses_partial_dates_and_returns_null_for_invalid_input(spark):
    texts_df = frame(
        spark, "text string", [[text] for text in [*PARSEABLE_DATES, *UNREADABLE]]
    )
    parsed_df = compute_once(texts_df, parsed=parse_partial_date("text"))
    rows = parsed_df.withColumn("precision", date_precision("text", "parsed")).collect()
    expected = PARSEABLE_DATES | dict.fromkeys(UNREADABLE, (None, None))
    assert {row.text: (row.parsed, row.precision) for row in rows} == expected


def compute_periods(spark, date_pairs):
    dates_df = frame(spark, "start date, end date", date_pairs)
    period_columns = calendar_period("start", "end"), years_between("start", "end")
    return dates_df.select("*", *period_columns).collect()


@pytest.mark.parametrize(
    ("start", "end", "period", "years"),
    [
        (date(1791, 3, 21), date(1829, 2, 16), (37, 10, 26), 37.904517),
        (date(1845, 10, 9), date(1817, 11, 6), (-27, -11, -3), -27.924880),
        (date(1804, 2, 29), date(1805, 2, 28), (0, 11, 30), 0.998802),
        (date(1820, 1, 31), date(1820, 3, 1), (0, 1, 1), 0.086071),
        (date(1800, 5, 5), date(1830, 5, 5), (30, 0, 0), 30.0),
    ],
)
def test_periods_match_known_values(spark, start, end, period, years):
    ((_, _, actual_period, actual_years),) = compute_periods(spark, [(start, end)])
    assert tuple(actual_period) == period
    assert actual_years == pytest.approx(years, abs=1e-6)


def add_months(start: date, months: int) -> date:
    year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
    return date(
        year, month + 1, min(start.day, calendar.monthrange(year, month + 1)[1])
    )


DAYS = st.dates(date(1795, 1, 1), date(1805, 1, 1))


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(DAYS, DAYS), min_size=50, max_size=100))
def test_start_plus_period_equals_end(spark, date_pairs):
    for start, end, (years, months, days), fractional_years in compute_periods(
        spark, date_pairs
    ):
        assert add_months(start, 12 * years + months) + timedelta(days) == end
        assert abs(months) < 12 and abs(days) < 31
        assert all(
            part * (end - start).days >= 0
            for part in (years, months, days, fractional_years)
        )
