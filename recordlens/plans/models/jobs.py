"""Jobs that train models on the source tables and predict missing values.

The first three assign every row a ``split``. Rows without the target value are ``unlabelled``.
Labelled rows whose ``row_id`` is a multiple of five are held out as ``test``, and the rest are
``train``. Evaluate a model by comparing its predictions with the labels of the test rows.
"""

from pyspark.sql import DataFrame, SparkSession

from recordlens.operators.sizes import ensure_parallelism
from recordlens.plans.models.gaps import (
    propose_ad_types,
    propose_birth_years,
    propose_confidence,
)
from recordlens.plans.models.matching import match_entries
from recordlens.settings import DEFAULT_STUDY, Study
from recordlens.sources.tables import read_table, read_tables


def classify_ad_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a text classifier on the manually labelled ads and predict a category for every ad.

    The model is naive Bayes on the words of the details, the job titles and the location type.

    Returns:
        ``row_id``, ``split``, the original ``ad_type`` and the ``predicted`` one.
    """
    return propose_ad_types(ensure_parallelism(read_table(spark, input_dir, "ads")))


def predict_confidence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a classifier on the researcher's confidence ratings and predict one for every record.

    The model is naive Bayes on the words of the notes and on which fields are non-null.

    Returns:
        ``row_id``, ``split``, the given ``confidence`` and the ``predicted`` low, medium or high.
    """
    return propose_confidence(
        ensure_parallelism(read_table(spark, input_dir, "people"))
    )


def estimate_birth_years(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate birth years from a person's other dates, so that more ages can be analysed.

    The model is a linear regression on the years of first marriage, first ad and death.

    Returns:
        ``row_id``, ``split``, ``birth_year`` and ``estimate`` for each person with at least one of
        those three years.
    """
    return propose_birth_years(read_table(spark, input_dir, "people"), study)


def match_listings_to_people(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Link each directory entry to the most likely person record.

    The features are the name format, whether the surname is a birth or married name, address
    similarity, whether the year falls within the person's working life, and the ``name_id`` of ads
    with the same name and address. Feature weights are learned from the ads.

    Returns:
        Every entry with a ``status`` (``matched``, ``unlikely``, ``ambiguous``, ``no_candidate``),
        the person's ``person_row_id``, ``person_name`` and ``name_id``, and the ``probability``.
    """
    listings, people, ads = read_tables(spark, input_dir, "listings", "people", "ads")
    return match_entries(
        ensure_parallelism(listings), ensure_parallelism(people), ads, study
    )
