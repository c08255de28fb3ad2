"""Ad counts per town.

Ads are always aggregated before they are joined to the town layer. This avoids skew: a town with a
third of all ads is a single row in every join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.functions.places import town_key
from recordlens.functions.text import pieces
from recordlens.operators.spelling import one_edit_join
from recordlens.operators.summaries import top_label, row_count
from recordlens.settings import Study
from recordlens.sources.scratch import checkpoint

# HLL sketches with 2^14 buckets have a standard error of 0.8% and are near exact for small towns.
_SKETCH_BITS = 14


def filter_state_ads(ads: DataFrame, study: Study) -> DataFrame:
    """Filter to ads in the study's state with a non-null city, and add ``town_key``."""
    state_ads = ads.filter((F.col("state") == study.state) & F.isnotnull("city"))
    return state_ads.withColumn("town_key", town_key("city", study.town_aliases))


def join_to_all_towns(towns: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left join every town, as ``city``, to its metrics by ``town_key``, dropping unknown keys."""
    town_names = towns.select(F.col("town").alias("city"))
    return town_names.join(
        metrics.withColumnRenamed("town_key", "city"), "city", "left"
    )


def add_town_geometry(town_metrics: DataFrame, towns: DataFrame) -> DataFrame:
    """Add the ``geometry`` of each ``city``."""
    return town_metrics.join(towns.withColumnRenamed("town", "city"), "city")


def count_ads_by_town_key(
    ads: DataFrame, study: Study, weight: str | None = None
) -> DataFrame:
    """Return the ``number`` of ads per ``town_key``, including keys that match no town.

    Each row counts as one ad, or as the value of its ``weight`` column if one is given.
    """
    return (
        filter_state_ads(ads, study)
        .groupBy("town_key")
        .agg(row_count(weight).alias("number"))
    )


def count_ads_per_town(
    ads: DataFrame, towns: DataFrame, study: Study, weight: str | None = None
) -> DataFrame:
    """Return each town's ``number`` of ads, or null if it has none, so maps show "no data"."""
    return join_to_all_towns(towns, count_ads_by_town_key(ads, study, weight))


def find_unknown_towns(ads: DataFrame, towns: DataFrame, study: Study) -> DataFrame:
    """Find unmatched town keys, count towns one edit away, and suggest the one with most ads."""
    counts = checkpoint(count_ads_by_town_key(ads, study))
    known_towns = join_to_all_towns(towns, counts).fillna({"number": 0})
    unmatched = counts.toDF("town_key", "ads").join(
        towns.select(F.col("town").alias("town_key")), "town_key", "left_anti"
    )
    suggestions = (
        one_edit_join(unmatched, "town_key", known_towns, "city")
        .groupBy("town_key")
        .agg(
            F.count("*").alias("candidates"),
            top_label("city", "number").alias("suggestion"),
        )
    )
    return unmatched.join(suggestions, "town_key", "left").fillna({"candidates": 0})


def estimate_distinct_advertisers(ads: DataFrame, study: Study) -> DataFrame:
    """Count ads and estimate distinct name IDs per town key, merging sketches for the state."""
    name_ids = filter_state_ads(ads, study).select(
        "town_key", F.posexplode(pieces("name_id")).alias("index", "label")
    )
    town_sketches = name_ids.groupBy("town_key").agg(
        F.count_if(F.col("index") == 0).alias("ads"),
        F.hll_sketch_agg(F.xxhash64("label"), _SKETCH_BITS).alias("sketch"),
    )
    totals = town_sketches.rollup("town_key").agg(
        F.sum("ads").alias("ads"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("advertisers"),
    )
    return totals.select(
        F.when(F.isnull("town_key"), "state").otherwise("town").alias("scope"),
        F.coalesce("town_key", F.lit(study.state)).alias("place"),
        "ads",
        "advertisers",
    )
