"""Job title normalization, co-occurrence counts and spelling variant detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.functions.text import pieces, replace_values
from recordlens.operators.cleaning import explode_delimited
from recordlens.operators.joins import join_lookup
from recordlens.operators.spelling import one_edit_join
from recordlens.operators.summaries import get_top_labels
from recordlens.settings import Study
from recordlens.sources.scratch import checkpoint


def split_titles(ads: DataFrame, study: Study) -> DataFrame:
    """Explode ``job_title`` into one row per ad and canonical title, with its ``position``.

    An ad without a title yields one row. Titles repeated within an ad are not deduplicated.
    """
    exploded_df = explode_delimited(ads, "job_title", "position")
    return exploded_df.withColumn(
        "job_title", replace_values("job_title", study.title_spellings)
    )


def count_title_cooccurrences(ads: DataFrame, study: Study) -> DataFrame:
    """Return each pair of co-occurring titles with its ad counts and Jaccard ``overlap``."""
    # Most ads share a few job_title values, so pre-aggregate to split each distinct value once.
    value_counts = checkpoint(
        ads.filter(F.isnotnull("job_title")).groupBy("job_title").count()
    )
    normalized = F.transform(
        pieces("job_title"), lambda title: replace_values(title, study.title_spellings)
    )
    title_sets = value_counts.select(
        F.sort_array(F.array_distinct(normalized)).alias("titles"), "count"
    )

    title_counts = (
        title_sets.select(F.explode("titles").alias("title"), "count")
        .groupBy("title")
        .sum()
    )
    pairs = (
        title_sets.select("*", F.posexplode("titles").alias("index", "title_a"))
        .withColumn(
            "title_b",
            F.explode(F.slice("titles", F.col("index") + 2, F.size("titles"))),
        )
        .groupBy("title_a", "title_b")
        .agg(F.sum("count").alias("together"))
    )
    for side in "ab":
        pairs = join_lookup(
            pairs, title_counts.toDF(f"title_{side}", f"ads_{side}"), f"title_{side}"
        )

    union_count = F.col("ads_a") + F.col("ads_b") - F.col("together")
    overlap = (F.col("together") / union_count).alias("overlap")
    return pairs.select("title_a", "title_b", "together", "ads_a", "ads_b", overlap)


def find_spelling_variants(ads: DataFrame, study: Study) -> DataFrame:
    """Return titles that fuzzy-match a more frequent one, with the top match as ``suggestion``.

    Titles match if their letters are within edit distance 1, ignoring case.
    """
    match_key = F.upper(F.regexp_replace("job_title", r"\P{L}", "")).alias("letters")
    title_counts = checkpoint(
        split_titles(ads, study)
        .groupBy("job_title")
        .agg(F.count("*").alias("n"), match_key)
        .filter(F.col("letters") != "")
    )
    top_spellings = get_top_labels(title_counts, ["letters"], "job_title").toDF(
        "letters", "suggestion", "suggestion_n"
    )
    candidates = top_spellings.withColumnRenamed("letters", "other")
    fuzzy_matches = one_edit_join(
        top_spellings.select("letters"), "letters", candidates, "other"
    ).drop("other")
    best_matches = get_top_labels(
        top_spellings.unionByName(fuzzy_matches),
        ["letters"],
        "suggestion",
        "suggestion_n",
    )
    return (
        join_lookup(title_counts, best_matches, "letters")
        .filter(F.col("suggestion_n") > F.col("n"))
        .drop("letters")
    )
