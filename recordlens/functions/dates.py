"""Parsing of hand-typed, mixed-precision dates, and calendar arithmetic. Time zone independent.

These expressions reference their arguments several times. Pass plain column references, and add
parsed dates to a DataFrame with ``recordlens.operators.cleaning.compute_once``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25

# English month names.
_MONTHS = (
    "January February March April May June July August September October November December"
).split()

_SEPARATOR = r"[\s\p{Punct}]"
_MONTH_PATTERN = "|".join(f"{month}|{month[:3]}" for month in _MONTHS)
_DATE_PATTERN = (
    rf"(?i)\A{_SEPARATOR}*+"
    rf"(?:(?:([0-9]{{1,2}}){_SEPARATOR}++)?({_MONTH_PATTERN}){_SEPARATOR}++)?"
    rf"(?!0000)([0-9]{{4}}){_SEPARATOR}*+\z"
)


def _extract_date_parts(text: Column | str) -> list[Column]:
    """Extract the raw day, month and year. Missing parts are empty strings."""
    return [F.regexp_extract(text, _DATE_PATTERN, group) for group in (1, 2, 3)]


def parse_partial_date(text: Column | str) -> Column:
    """Parse ``9 April 1802``, ``Apr. 1802`` or ``1802``, defaulting a missing day or month to 1.

    Case, whitespace and punctuation are ignored. Other formats and invalid dates return null.
    """
    day, month, year = _extract_date_parts(text)
    month_abbrevs = F.lit(",".join(name[:3].upper() for name in _MONTHS))
    month_number = F.find_in_set(F.upper(F.substring(month, 1, 3)), month_abbrevs)
    return F.concat(
        F.nullif(year, F.lit("")),
        F.lit("-"),
        F.greatest(month_number, F.lit(1)).cast("string"),
        F.lit("-"),
        F.regexp_replace(day, "^$", "1"),
    ).try_cast("date")


def date_precision(text: Column | str, parsed: Column | str) -> Column:
    """Return the text's precision (``day``, ``month`` or ``year``), or null if ``parsed`` is."""
    day, month, _ = _extract_date_parts(text)
    precision = F.when(day != "", "day").when(month != "", "month").otherwise("year")
    return F.when(F.isnotnull(parsed), precision)


def _months_and_days_between(
    start: Column | str, end: Column | str
) -> tuple[Column, Column]:
    """Return the signed number of whole months between two dates, and the remaining days."""
    # Encode dates with 32 days per month so that truncation discards an incomplete month.
    first, last = (
        (F.year(d) * 12 + F.month(d)) * 32 + F.dayofmonth(d) for d in (start, end)
    )
    months = ((last - first) / 32).cast("int")
    return months, F.datediff(end, F.add_months(start, months))


def calendar_period(start: Column | str, end: Column | str) -> Column:
    """Return the ``years``, ``months`` and ``days`` between two dates, negative if end < start."""
    months, days = _months_and_days_between(start, end)
    return F.struct(
        (months / 12).cast("int").alias("years"),
        (months % 12).alias("months"),
        days.alias("days"),
    )


def years_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional years between two dates, a whole number on every anniversary."""
    months, days = _months_and_days_between(start, end)
    return months / 12 + days / DAYS_PER_YEAR


def decade(year: Column) -> Column:
    """Round a year down to the start of its decade."""
    return year - F.pmod(year, F.lit(10))
