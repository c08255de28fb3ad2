"""Survival analysis of advertisers' time to marriage, censoring the never-married at death."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordlens.functions.dates import decade, parse_partial_date
from recordlens.functions.text import first_list_item
from recordlens.operators.cleaning import compute_once


def compute_time_to_event(persons: DataFrame) -> DataFrame:
    """Return each person's first-ad ``decade`` and the ``days`` from that ad to marriage or death.

    ``marries`` is true for a person with a spouse or a marriage date. Rows with a negative duration
    or a missing or unparseable date are dropped.
    """
    marries = F.coalesce("spouse", "marriage_date").isNotNull()
    end_date = F.when(marries, first_list_item("marriage_date")).otherwise(
        F.col("death_date")
    )
    raw_dates = persons.select(
        marries.alias("marries"), "ad_date", end_date.alias("end_date")
    )
    parsed = compute_once(
        raw_dates,
        start=parse_partial_date("ad_date"),
        end=parse_partial_date("end_date"),
    )
    days = F.datediff("end", "start").alias("days")
    return parsed.select(
        decade(F.year("start")).alias("decade"), days, "marries"
    ).filter("days >= 0")


def estimate_survival_curves(durations: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate for each decade at every observed duration.

    Durations are aggregated first, so a decade's window partition has at most one row per day
    regardless of the number of persons.
    """
    event_counts = durations.groupBy("decade", "days").agg(
        F.count_if("marries").alias("married"),
        F.count_if(~F.col("marries")).alias("died_single"),
    )
    decade_window = Window.partitionBy("decade")
    at_risk = F.sum(F.col("married") + F.col("died_single")).over(
        decade_window.orderBy(F.desc("days"))
    )
    conditional_survival = 1 - F.col("married") / F.col("at_risk")
    still_single = F.product(conditional_survival).over(decade_window.orderBy("days"))
    return event_counts.withColumn("at_risk", at_risk).select(
        "decade",
        "days",
        "at_risk",
        "married",
        "died_single",
        still_single.alias("still_single"),
    )
