"""Event timelines and career summaries per person label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.functions.dates import parse_partial_date
from recordlens.functions.places import town_key
from recordlens.functions.text import pieces
from recordlens.operators.cleaning import union_tables
from recordlens.operators.ordering import count_changes, add_running_total
from recordlens.plans.identities.links import explode_ad_labels
from recordlens.settings import Study
from recordlens.sources.scratch import checkpoint


def build_timelines(people: DataFrame, ads: DataFrame) -> DataFrame:
    """Return each label's distinct births, marriages, ads and deaths, numbered by date in ``seq``."""

    def select_events(df: DataFrame, event_type: str, date: Column) -> DataFrame:
        return df.select(
            "name_id", F.lit(event_type).alias("event"), date.alias("date_text")
        )

    events = union_tables(
        select_events(people, "birth", F.col("birth_date")),
        select_events(people, "marriage", F.explode(pieces("marriage_date"))),
        select_events(people, "death", F.col("death_date")),
        select_events(explode_ad_labels(ads), "ad", F.col("year")),
    )
    deduplicated = events.filter(
        F.isnotnull("name_id") & (F.col("date_text") != "")
    ).distinct()
    with_dates = checkpoint(
        deduplicated.withColumn("event_date", parse_partial_date("date_text"))
    )
    order_by = [F.asc_nulls_last("event_date"), "event", "date_text"]
    numbered = add_running_total(with_dates, "name_id", order_by, F.lit(1), "seq")
    return numbered.select(
        "name_id", F.col("seq").cast("int"), "event", "date_text", "event_date"
    )


def summarize_careers(ads: DataFrame, study: Study) -> DataFrame:
    """Aggregate each label's ad count, first and last year, distinct places and number of moves."""
    town = town_key("city", study.town_aliases).alias("town")
    place = F.when(F.isnotnull("city") & F.isnotnull("state"), F.struct(town, "state"))
    ad_places = checkpoint(
        explode_ad_labels(ads).select("name_id", "year", "row_id", place.alias("place"))
    )

    totals = ad_places.groupBy("name_id").agg(
        F.count("*").alias("ads"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("place").alias("places"),
    )
    moves = count_changes(
        ad_places.dropna(), "name_id", ["year", "row_id"], "place", "moves"
    )
    return totals.join(moves, "name_id", "left").fillna({"moves": 0})
