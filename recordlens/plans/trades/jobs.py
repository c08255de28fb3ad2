"""Job title analyses. Each ad lists its titles in one field, spelled as in the source."""

from pyspark.sql import DataFrame, SparkSession

from recordlens.operators.sizes import ensure_parallelism
from recordlens.plans.trades.titles import (
    find_spelling_variants,
    split_titles,
    count_title_cooccurrences,
)
from recordlens.plans.trades.vocabulary import (
    SIGNIFICANCE_THRESHOLD,
    find_distinctive_words,
)
from recordlens.settings import DEFAULT_STUDY, Study
from recordlens.sources.schemas import AD_FIELDS
from recordlens.sources.tables import read_table


def job_titles(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Explode each ad's list of job titles into one row per ad and canonical title.

    Only titles in the study's ``title_spellings`` are normalized; all others are left unchanged.

    Returns:
        The ad's columns, with a single title in ``job_title`` and its ``position`` in the list.
        An ad without a title yields one row.
    """
    titles_df = split_titles(read_table(spark, input_dir, "ads"), study)
    return titles_df.select("row_id", "position", *AD_FIELDS.names)


def title_pairs(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Measure how often job titles co-occur in the same ad.

    Returns:
        One row per co-occurring pair (``title_a`` < ``title_b``), with the ad counts for the pair
        (``together``) and each title (``ads_a``, ``ads_b``), and the Jaccard index (``overlap``).
    """
    return count_title_cooccurrences(read_table(spark, input_dir, "ads"), study)


def misspelt_titles(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Suggest new ``title_spellings`` entries by fuzzy-matching rare titles to more frequent ones.

    Titles match if their letters are within edit distance 1, ignoring case.

    Returns:
        ``job_title`` with its count ``n``, and the ``suggestion`` with its count ``suggestion_n``.
    """
    return find_spelling_variants(read_table(spark, input_dir, "ads"), study)


def trade_vocabulary(
    spark: SparkSession,
    input_dir: str,
    study: Study = DEFAULT_STUDY,
    min_score: float = SIGNIFICANCE_THRESHOLD,
) -> DataFrame:
    """Find the words overrepresented in each trade's ads, which indicate what it made and sold.

    Words are lowercased sequences of letters in ``additional_details``. Only ads with at least one
    title and one word are included, and each title or word is counted once per ad.

    Returns:
        One row per significant ``job_title`` and ``word``, with ad counts for the title
        (``title_ads``), the word (``word_ads``) and both (``together``), and the log-likelihood
        ``score``.
    """
    ads = read_table(spark, input_dir, "ads").select("job_title", "additional_details")
    return find_distinctive_words(ensure_parallelism(ads), study, min_score)
