"""Job title counts, shares and spatial statistics by town."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.functions.dates import decade
from recordlens.operators.components import connected_components, label_components
from recordlens.operators.jitter import COPIES
from recordlens.operators.joins import join_lookup, join_by_key
from recordlens.operators.rings import find_shared_borders
from recordlens.operators.summaries import top_label, get_top_labels, row_count
from recordlens.plans.towns.counts import join_to_all_towns, filter_state_ads
from recordlens.plans.trades.titles import split_titles
from recordlens.settings import Study
from recordlens.sources.scratch import checkpoint, checkpoint_all

_EPSILON = 1e-9


def count_titles_by_place(ads: DataFrame, study: Study) -> DataFrame:
    """Count mentions (``n``) and ads per ``city``, ``state`` and canonical title, including null.

    An ad counts towards ``COPIES`` only for its first title, so ``COPIES`` sums to the number of
    ads in each place.
    """
    aggregations = F.count("*").alias("n"), F.count_if(F.col("position") == 1).alias(
        COPIES
    )
    return (
        split_titles(ads, study)
        .groupBy("city", "state", "job_title")
        .agg(*aggregations)
    )


def count_titles(
    ads: DataFrame, study: Study, *group_columns: str, places: DataFrame | None = None
) -> DataFrame:
    """Count mentions (``n``) of each title per ``town_key`` and any additional grouping columns.

    Pass a stored result of ``count_titles_by_place`` as ``places`` to avoid rescanning the ads.
    """
    if places is None:
        mentions = _explode_state_titles(ads, study)
        weight = None
    else:
        mentions = filter_state_ads(places, study).filter(F.isnotnull("job_title"))
        weight = "n"
    return mentions.groupBy("town_key", *group_columns, "job_title").agg(
        row_count(weight).alias("n")
    )


def add_title_counts(counts: DataFrame, ads: DataFrame, study: Study) -> DataFrame:
    """Add the titles of new ads to an existing ``count_titles`` result."""
    mentions = _explode_state_titles(ads, study).select(
        "town_key", "job_title", F.lit(1).alias("n")
    )
    return (
        counts.unionByName(mentions)
        .groupBy("town_key", "job_title")
        .agg(F.sum("n").alias("n"))
    )


def _explode_state_titles(ads: DataFrame, study: Study) -> DataFrame:
    return split_titles(filter_state_ads(ads, study), study).filter(
        F.isnotnull("job_title")
    )


def get_top_title_per_town(
    ads: DataFrame,
    towns: DataFrame,
    study: Study,
    title_counts: DataFrame | None = None,
) -> DataFrame:
    """Return each town's most common title and its count, breaking ties by code point order.

    Pass the result of ``count_titles`` as ``title_counts`` to avoid recomputing it.
    """
    title_counts = count_titles(ads, study) if title_counts is None else title_counts
    return join_to_all_towns(
        towns, get_top_labels(title_counts, ["town_key"], "job_title")
    )


def compute_title_shares(ads: DataFrame, study: Study) -> DataFrame:
    """Compute each title's count and ``share`` per town key and decade, and flag the top title."""
    dated_ads = ads.filter(F.isnotnull("year")).withColumn(
        "decade", decade(F.col("year"))
    )
    counts = checkpoint(count_titles(dated_ads, study, "decade"))
    totals = counts.groupBy("town_key", "decade").agg(
        F.sum("n").alias("total"), top_label("job_title", "n").alias("top")
    )
    return join_lookup(counts, totals, ["town_key", "decade"]).select(
        *counts.columns,
        (F.col("n") / F.col("total")).alias("share"),
        (F.col("job_title") == F.col("top")).alias("is_top"),
    )


def find_title_regions(ads: DataFrame, towns: DataFrame, study: Study) -> DataFrame:
    """Assign each town with a top title to a contiguous ``region`` of towns with that top title."""
    top_titles = checkpoint(
        get_top_title_per_town(ads, towns, study).select("city", "job_title").dropna()
    )
    borders = find_shared_borders(towns, "town").select("a", "b")
    edges_with_title = join_by_key(
        borders, top_titles.withColumnRenamed("city", "a"), "a"
    )
    same_title_edges = join_by_key(
        edges_with_title, top_titles.withColumnRenamed("city", "b"), ["b", "job_title"]
    )
    regions = connected_components(same_title_edges.select("a", "b"))
    return label_components(top_titles, "city", regions, "region", "region_towns")


def compute_morans_i(ads: DataFrame, towns: DataFrame, study: Study) -> DataFrame:
    """Compute Moran's I of each title's share per town, over pairs of neighbouring towns.

    Sums over all towns are derived from only the towns that have the title, which avoids a cross
    join of towns and titles.
    """
    known_towns = towns.select(F.col("town").alias("town_key"))
    counts = checkpoint(join_by_key(count_titles(ads, study), known_towns, "town_key"))
    totals = checkpoint(counts.groupBy("town_key").agg(F.sum("n").alias("total")))
    pairs = find_shared_borders(towns, "town").select("a", "b")
    for side in "ab":
        pairs = join_by_key(pairs, totals.select(F.col("town_key").alias(side)), side)
    share = (F.col("n") / F.col("total")).alias("share")
    pairs, shares = checkpoint_all(
        pairs,
        join_by_key(counts, totals, "town_key").select("job_title", "town_key", share),
    )
    num_towns = totals.count()
    num_pairs = pairs.count()

    # A title found in every town may have near-equal shares; centre them to avoid precision loss.
    is_in_all_towns = F.col("towns") == num_towns
    title_stats = shares.groupBy("job_title").agg(
        F.count("*").alias("towns"),
        (F.sum("share") / max(num_towns, 1)).alias("mean_share"),
        (F.min("share") < F.max("share")).alias("varies"),
    )
    offset = F.when(is_in_all_towns, F.col("mean_share")).otherwise(0.0)
    shifted_shares = checkpoint(
        join_by_key(shares, title_stats, "job_title").select(
            "job_title",
            F.col("town_key").alias("a"),
            (F.col("share") - offset).alias("own"),
        )
    )
    sums_of_squares = shifted_shares.groupBy("job_title").agg(
        F.sum(F.col("own") ** 2).alias("squares")
    )
    neighbours = join_by_key(
        shifted_shares, pairs.select("a", "b").union(pairs.select("b", "a")), "a"
    )
    pair_sums = (
        join_lookup(
            neighbours,
            shifted_shares.toDF("job_title", "b", "other"),
            ["job_title", "b"],
        )
        .groupBy("job_title")
        .agg(
            F.expr("sum(own * other) / 2").alias("products"), F.sum("own").alias("ends")
        )
    )

    mean = F.col("mean_share") - offset
    cross_products = (
        F.zeroifnull("products") - mean * F.zeroifnull("ends") + num_pairs * mean**2
    )
    squared_deviations = F.col("squares") - num_towns * mean**2
    has_variance = F.col("varies") | ~is_in_all_towns
    raw_morans_i = F.when(
        has_variance,
        F.try_divide(num_towns * cross_products, num_pairs * squared_deviations),
    )
    morans_i = (
        F.when(F.abs(raw_morans_i) < _EPSILON, 0.0)
        .otherwise(raw_morans_i)
        .alias("morans_i")
    )
    combined_stats = title_stats.join(sums_of_squares, "job_title").join(
        pair_sums, "job_title", "left"
    )
    return combined_stats.select("job_title", "towns", "mean_share", morans_i)
