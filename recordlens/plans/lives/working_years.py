"""Timing of ads relative to life events. Ads have only a year, so only years are compared."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.functions.dates import parse_partial_date
from recordlens.functions.text import first_list_item
from recordlens.operators.joins import join_by_key, salted_enrich
from recordlens.plans.identities.links import explode_ad_labels


def compute_life_event_years(people: DataFrame) -> DataFrame:
    """Return the years in which each ``name_id`` was ``born``, first ``married`` and ``died``.

    Conflicting rows resolve to the longest lifespan: the earliest birth and the latest death.
    """
    return (
        people.filter(F.isnotnull("name_id"))
        .groupBy("name_id")
        .agg(
            F.min(F.year(parse_partial_date("birth_date"))).alias("born"),
            F.min(F.year(parse_partial_date(first_list_item("marriage_date")))).alias(
                "married"
            ),
            F.max(F.year(parse_partial_date("death_date"))).alias("died"),
        )
    )


def find_ads_outside_lifespan(
    people: DataFrame, ads: DataFrame, min_age: int
) -> DataFrame:
    """Return the ad and ``name_id`` pairs flagged as ``too_young`` or ``after_death``."""
    mentions = explode_ad_labels(ads).select("row_id", "name_id", "year")
    enriched = salted_enrich(
        mentions, compute_life_event_years(people).drop("married"), "name_id"
    )
    year = F.col("year")
    problem = F.when(year < F.col("born") + min_age, "too_young").when(
        year > F.col("died"), "after_death"
    )
    flagged = enriched.select(
        *mentions.columns, "born", "died", problem.alias("problem")
    )
    return flagged.filter(F.isnotnull("problem"))


def count_ads_by_years_married(people: DataFrame, ads: DataFrame) -> DataFrame:
    """Count the ``persons`` who advertised, and their ``ads``, by years since first marriage."""
    yearly_counts = (
        explode_ad_labels(ads).groupBy("name_id", "year").agg(F.count("*").alias("ads"))
    )
    years_married = (F.col("year").cast("long") - F.col("married")).alias(
        "years_married"
    )
    return (
        join_by_key(yearly_counts, compute_life_event_years(people), "name_id")
        .dropna(subset=["year", "married"])
        .groupBy(years_married)
        .agg(F.count("*").alias("persons"), F.sum("ads").alias("ads"))
    )
