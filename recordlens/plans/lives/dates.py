"""Row-level date transformations for the people sheet. None of them requires a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.functions.dates import (
    calendar_period,
    date_precision,
    parse_partial_date,
    years_between,
)
from recordlens.functions.text import first_list_item
from recordlens.operators.cleaning import (
    compute_once,
    exclude_matching,
    explode_delimited,
    explode_delimited_zipped,
)

# Marks the spouse from a second marriage in the people sheet.
SECOND_SPOUSE_MARKER = "2nd"


def unpivot_dates(people: DataFrame) -> DataFrame:
    """Return one row per non-null birth, ad or death date, with its parsed value and precision."""
    raw_dates = people.unpivot(
        "row_id", ["birth_date", "ad_date", "death_date"], "field", "date_text"
    )
    parsed = compute_once(raw_dates.dropna(), parsed=parse_partial_date("date_text"))
    return parsed.withColumn("precision", date_precision("date_text", "parsed"))


def compute_lifespans(people: DataFrame) -> DataFrame:
    """Compute the calendar period from birth to death for people with both dates parseable."""
    parsed = compute_once(
        people,
        born=parse_partial_date("birth_date"),
        died=parse_partial_date("death_date"),
    )
    lifespans = parsed.dropna(subset=["born", "died"]).withColumns(
        {
            "period": calendar_period("born", "died"),
            "lifespan": years_between("born", "died"),
        }
    )
    return lifespans.select("row_id", "born", "died", "period.*", "lifespan")


def pair_marriages_by_position(people: DataFrame) -> DataFrame:
    """Zip each person's spouses and marriage dates by position and add the age at each marriage."""
    with_birth_date = compute_once(people, born=parse_partial_date("birth_date"))
    marriages = explode_delimited_zipped(
        with_birth_date, ["spouse", "marriage_date"], "marriage_no"
    )
    parsed = compute_once(marriages, married_on=parse_partial_date("marriage_date"))
    age = years_between("born", "married_on").alias("age")
    return parsed.select(
        "row_id", "marriage_no", "spouse", "marriage_date", "married_on", age
    )


def build_candidate_marriages(people: DataFrame) -> DataFrame:
    """Build the cross product of each row's spouses and marriage dates, minus second spouses."""
    married = people.dropna(how="all", subset=["spouse", "marriage_date"])
    spouses = exclude_matching(
        explode_delimited(married, "spouse", "spouse_no"),
        "spouse",
        SECOND_SPOUSE_MARKER,
    )
    candidates = explode_delimited(spouses, "marriage_date", "date_no")
    return candidates.select(
        "row_id", "spouse_no", "date_no", "name", "spouse", "marriage_date"
    )


def find_invalid_dates(people: DataFrame) -> DataFrame:
    """Return the dates flagged as ``unreadable``, ``before_birth`` or ``after_death``.

    Only the first marriage date is validated. Dates are compared by year to avoid false positives
    from low-precision dates.
    """
    with_year_bounds = compute_once(
        people.withColumn("marriage_date", first_list_item("marriage_date")),
        born=F.year(parse_partial_date("birth_date")),
        died=F.year(parse_partial_date("death_date")),
    )
    date_columns = ["birth_date", "ad_date", "death_date", "marriage_date"]
    raw_dates = with_year_bounds.unpivot(
        ["row_id", "born", "died"], date_columns, "field", "date_text"
    )
    parsed = compute_once(
        raw_dates.filter(F.col("date_text") != ""),
        year=F.year(parse_partial_date("date_text")),
    )
    problem = (
        F.when(F.isnull("year"), "unreadable")
        .when(F.col("year") < F.col("born"), "before_birth")
        .when(
            (F.col("year") > F.col("died")) & (F.col("field") != "birth_date"),
            "after_death",
        )
    )
    return parsed.select(
        "row_id", "field", "date_text", problem.alias("problem")
    ).dropna()
