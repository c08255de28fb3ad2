"""Compute each person's age at first ad and at first marriage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.functions.dates import parse_partial_date, years_between
from recordlens.functions.text import first_list_item
from recordlens.operators.cleaning import (
    compute_once,
    exclude_values,
    exclude_matching,
    fill_nulls_by_key,
)
from recordlens.operators.joins import salted_join
from recordlens.operators.skew import estimate_key_counts, select_top_keys
from recordlens.plans.lives.dates import SECOND_SPOUSE_MARKER
from recordlens.settings import Study
from recordlens.sources.scratch import checkpoint_all

_MARRIAGE_KEY = ["name", "spouse", "marriage_date", "birth_date", "ad_date"]
# Number of person-marriage pairs that fit in one salt bucket of a ``salted_join``.
_PAIRS_PER_PART = 250**2

# Maps each measure that ends at the marriage date to its start date column.
WEDDING_MEASURES = {
    "age_marriage": "birth_date_format",
    "diff_ad_marriage": "ad_date_format",
}


def fill_ad_dates(people: DataFrame, study: Study) -> DataFrame:
    """Fill null ``ad_date`` values from the study's known publication dates by ``ad_id``."""
    return fill_nulls_by_key(people, "ad_date", "ad_id", study.known_ad_dates)


def add_age_at_ad(people: DataFrame) -> DataFrame:
    """Add the parsed ``birth_date_format`` and ``ad_date_format``, and the derived ``age_ad``."""
    parsed = compute_once(
        people,
        birth_date_format=parse_partial_date("birth_date"),
        ad_date_format=parse_partial_date("ad_date"),
    )
    return parsed.withColumn(
        "age_ad", years_between("birth_date_format", "ad_date_format")
    )


def compute_ad_ages(people: DataFrame, study: Study) -> DataFrame:
    """Compute age at first ad per distinct name, birth date and ad date, even if implausible."""
    distinct_people = (
        fill_ad_dates(people, study).select("name", "birth_date", "ad_date").distinct()
    )
    return add_age_at_ad(distinct_people)


def extract_first_marriages(people: DataFrame, study: Study) -> DataFrame:
    """Return distinct first marriages (name, spouse, date) with ``marriage_date_format`` added."""
    first_listed = exclude_values(people, "name", study.excluded_from_marriages).select(
        "name",
        *[
            first_list_item(column).alias(column)
            for column in ("spouse", "marriage_date")
        ]
    )
    complete_rows = first_listed.filter(
        F.isnotnull("spouse") & (F.col("marriage_date") != "")
    )
    weddings = exclude_matching(
        complete_rows, "spouse", SECOND_SPOUSE_MARKER
    ).distinct()
    return compute_once(
        weddings, marriage_date_format=parse_partial_date("marriage_date")
    )


def materialize_ages_and_marriages(people: DataFrame, study: Study) -> list[DataFrame]:
    """Eagerly checkpoint ``compute_ad_ages`` and ``extract_first_marriages`` for reuse."""
    return checkpoint_all(
        compute_ad_ages(people, study), extract_first_marriages(people, study)
    )


def common_names(ages: DataFrame, weddings: DataFrame) -> DataFrame:
    """Return the most skewed names, if any, with estimated ``ages`` and ``weddings`` row counts.

    Runs eagerly so that multiple joins of the two tables can share one hot key detection pass.
    """
    age_counts = estimate_key_counts(ages, "name").toDF("name", "ages")
    wedding_counts = estimate_key_counts(weddings, "name").toDF("name", "weddings")
    combined = age_counts.unionByName(wedding_counts, allowMissingColumns=True).filter(
        F.isnotnull("name")
    )
    name_counts = combined.groupBy("name").agg(
        *[F.max(side).alias(side) for side in ("ages", "weddings")]
    )
    pair_count = F.coalesce("ages", F.lit(1)) * F.coalesce("weddings", F.lit(1))
    hot_keys = select_top_keys(
        name_counts.filter(pair_count > _PAIRS_PER_PART), pair_count
    )
    return name_counts.limit(0) if hot_keys is None else hot_keys


def marriage_ages(
    ages: DataFrame, weddings: DataFrame, common: DataFrame | None = None
) -> DataFrame:
    """Join each ``extract_first_marriages`` row to all ``compute_ad_ages`` rows of the same name.

    ``age_marriage`` is measured from birth and ``diff_ad_marriage`` from the first ad, so the
    latter is negative if the marriage came first. Pass known hot keys as ``common``, with the
    schema of ``common_names``, to skip hot key detection.
    """
    left_counts = right_counts = None
    if common is not None:
        left_counts = common.select("name", "weddings")
        right_counts = common.select("name", "ages")
    joined = salted_join(
        weddings, ages, "name", left_counts=left_counts, right_counts=right_counts
    )
    measure_columns = [
        years_between(start_column, "marriage_date_format").alias(measure)
        for measure, start_column in WEDDING_MEASURES.items()
    ]
    derived_columns = [
        "birth_date_format",
        "ad_date_format",
        "age_ad",
        "marriage_date_format",
    ]
    return joined.select(*_MARRIAGE_KEY, *derived_columns, *measure_columns)


def compute_first_marriage_ages(people: DataFrame, study: Study) -> DataFrame:
    """Compute ``marriage_ages`` directly from the people sheet."""
    name_counts = estimate_key_counts(people, "name").toDF("name", "ages")
    common = name_counts.withColumn("weddings", F.col("ages"))
    return marriage_ages(
        compute_ad_ages(people, study), extract_first_marriages(people, study), common
    )


def event_order(marriages: DataFrame) -> DataFrame:
    """Keep rows with both ages and add ``side``: 1 if ad first, -1 if marriage first, 0 if tied."""
    side = F.signum(F.col("age_marriage") - F.col("age_ad")).cast("int").alias("side")
    complete_rows = marriages.dropna(subset=["age_ad", "age_marriage"])
    return complete_rows.select(*_MARRIAGE_KEY, "age_ad", "age_marriage", side)
