"""Keyword extraction per job title using the log-likelihood ratio test (Dunning, 1993)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.functions.text import pieces, replace_values
from recordlens.operators.joins import join_by_key
from recordlens.settings import Study
from recordlens.sources.scratch import checkpoint

# Chi-squared critical value for p = 0.001 with one degree of freedom.
SIGNIFICANCE_THRESHOLD = 10.83


def find_distinctive_words(ads: DataFrame, study: Study, min_score: float) -> DataFrame:
    """Return ``job_title`` and ``word`` pairs that co-occur significantly more than by chance.

    A null title and a null word are added to every ad as wildcards. A single scan and aggregation
    then yields the pair counts, both marginals and the grand total, without shuffling the ad text.
    """
    titles = F.transform(
        pieces("job_title"), lambda title: replace_values(title, study.title_spellings)
    )
    tokens = F.regexp_extract_all("additional_details", F.lit(r"\p{L}+"), 0)
    words = F.transform(F.array_distinct(tokens), lambda token: F.lower(token))
    counts = checkpoint(
        ads.filter(
            F.isnotnull("job_title") & F.col("additional_details").rlike(r"\p{L}")
        )
        .select(
            _with_null_wildcard(titles).alias("titles"),
            _with_null_wildcard(words).alias("words"),
        )
        .select(F.explode_outer("titles").alias("job_title"), "words")
        .select("job_title", F.explode_outer("words").alias("word"))
        .groupBy("job_title", "word")
        .agg(F.count("*").alias("together"))
    )
    is_wildcard_title = F.isnull("job_title")
    is_wildcard_word = F.isnull("word")
    total_ads = (
        counts.filter(is_wildcard_title & is_wildcard_word)
        .agg(F.zeroifnull(F.sum("together")))
        .first()[0]
    )
    title_counts = counts.filter(is_wildcard_word).selectExpr(
        "job_title", "together AS title_ads"
    )
    word_counts = counts.filter(is_wildcard_title).selectExpr(
        "word", "together AS word_ads"
    )
    pairs = join_by_key(
        join_by_key(counts, word_counts, "word"), title_counts, "job_title"
    )

    # Cast to decimal because the products can overflow a 64-bit integer.
    pair_ads, title_ads = (
        F.col(name).cast("decimal(19, 0)") for name in ("together", "title_ads")
    )
    return (
        pairs.filter(pair_ads * total_ads > title_ads * F.col("word_ads"))
        .select(
            "job_title",
            "word",
            "title_ads",
            "word_ads",
            "together",
            _log_likelihood_score(total_ads),
        )
        .filter(F.col("score") >= min_score)
    )


def _with_null_wildcard(items: Column) -> Column:
    return F.array_union(items, F.array(F.lit(None).cast("string")))


def _log_likelihood_score(total_ads: int) -> Column:
    pair_ads, title_ads, word_ads = (
        F.col(c).cast("double") for c in ("together", "title_ads", "word_ads")
    )
    contingency_cells = [
        (pair_ads, title_ads, word_ads),
        (title_ads - pair_ads, title_ads, total_ads - word_ads),
        (word_ads - pair_ads, total_ads - title_ads, word_ads),
        (
            total_ads - title_ads - word_ads + pair_ads,
            total_ads - title_ads,
            total_ads - word_ads,
        ),
    ]
    terms = [
        F.when(
            observed > 0,
            observed * F.log(observed / (row_total * col_total / total_ads)),
        ).otherwise(0.0)
        for observed, row_total, col_total in contingency_cells
    ]
    return (2 * sum(terms)).alias("score")
