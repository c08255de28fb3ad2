"""Model-based imputation of missing values.

Labelled rows whose ``row_id`` is a multiple of five are held out as ``test`` for model evaluation.
"""

from itertools import combinations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.functions.dates import parse_partial_date
from recordlens.functions.text import first_list_item, words
from recordlens.operators.classify import predict_labels
from recordlens.operators.cleaning import compute_once
from recordlens.plans.lives.ages import fill_ad_dates
from recordlens.settings import Study
from recordlens.sources.scratch import checkpoint

_TEST_SPLIT_MODULUS = 5
_RATINGS = ["low", "medium", "high"]
_PREDICTOR_EVENTS = ("married", "advertised", "died")


def _add_train_test_split(df: DataFrame, label_col: str) -> DataFrame:
    """Add a ``split`` column with the value ``unlabelled``, ``test`` or ``train``."""
    is_held_out = F.col("row_id") % _TEST_SPLIT_MODULUS == 0
    split = (
        F.when(F.isnull(label_col), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    return df.withColumn("split", split)


def _build_weighted_training_set(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the training rows on ``columns``, with each group's row count as ``weight``."""
    return (
        df.filter(F.col("split") == "train")
        .groupBy(*columns)
        .agg(F.count("*").alias("weight"))
    )


def _presence_token(column: str) -> Column:
    """Return a token indicating whether the column is non-null."""
    return F.when(F.isnull(column), f"no {column}").otherwise(column)


def _category_token(column: str) -> Column:
    """Encode the column's whole value as a single ``column=VALUE`` token."""
    return F.concat_ws("=", F.lit(column), F.upper(column))


def propose_ad_types(ads: DataFrame) -> DataFrame:
    """Return each ad's ``predicted`` category, based on its text, job titles and location type."""
    split_df = _add_train_test_split(ads, "ad_type")
    text_col = "additional_details"
    categorical_cols = ["job_title", "location_type"]
    tokens = F.concat(
        words(text_col),
        F.array(_presence_token(text_col), *map(_category_token, categorical_cols)),
    )
    train_df = _build_weighted_training_set(
        split_df, text_col, *categorical_cols, "ad_type"
    ).withColumn("tokens", tokens)
    predictions = predict_labels(
        train_df, split_df.withColumn("tokens", tokens), "ad_type"
    )
    return predictions.select("row_id", "split", "ad_type", "predicted")


def propose_confidence(people: DataFrame) -> DataFrame:
    """Return each person's ``predicted`` rating, based on the notes and which fields are set."""
    rating = F.when(F.col("confidence").isin(_RATINGS), F.col("confidence"))
    presence_tokens = map(_presence_token, people.drop("row_id", "confidence").columns)
    tokenized = people.withColumns(
        {
            "confidence": rating,
            "tokens": F.concat(words("notes"), F.array(*presence_tokens)),
        }
    )
    split_df = _add_train_test_split(tokenized, "confidence")
    predictions = predict_labels(
        _build_weighted_training_set(split_df, "tokens", "confidence"),
        split_df,
        "confidence",
    )
    return predictions.select("row_id", "split", "confidence", "predicted")


def propose_birth_years(people: DataFrame, study: Study) -> DataFrame:
    """Return a birth year ``estimate`` for each person with a parseable ad, marriage or death date.

    A linear regression predicts the age at the most informative known event. Each combination of
    known events has its own features, so missing event years never need to be imputed.
    """
    event_years = compute_once(
        fill_ad_dates(people, study),
        birth_year=F.year(parse_partial_date("birth_date")),
        married=F.year(parse_partial_date(first_list_item("marriage_date"))),
        advertised=F.year(parse_partial_date("ad_date")),
        died=F.year(parse_partial_date("death_date")),
    )
    split_df = _add_train_test_split(
        event_years.dropna(how="all", subset=list(_PREDICTOR_EVENTS)), "birth_year"
    )
    output_cols = ["row_id", "split", "birth_year"]
    train_df = checkpoint(
        _build_weighted_training_set(split_df, *_PREDICTOR_EVENTS, "birth_year")
    )
    if train_df.isEmpty():
        return split_df.select(
            *output_cols, F.lit(None).cast("double").alias("estimate")
        )

    reference_year = F.coalesce(*_PREDICTOR_EVENTS)
    features = _build_event_features(reference_year)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    estimator = LinearRegression(
        labelCol="age", weightCol="weight", solver="normal", regParam=0.01
    )
    labelled_df = train_df.withColumns(
        {**features, "age": reference_year - F.col("birth_year")}
    )
    model = estimator.fit(assembler.transform(labelled_df))
    predictions = model.transform(assembler.transform(split_df.withColumns(features)))
    return predictions.select(
        *output_cols, F.round(reference_year - F.col("prediction"), 1).alias("estimate")
    )


def _build_event_features(reference_year: Column) -> dict[str, Column]:
    """Build an indicator and offsets from ``reference_year`` for each combination of events."""
    known_events = F.concat_ws(
        "_", *[F.when(F.isnotnull(event), event) for event in _PREDICTOR_EVENTS]
    )
    features = {}
    for size in range(1, len(_PREDICTOR_EVENTS) + 1):
        for events in combinations(_PREDICTOR_EVENTS, size):
            name = "_".join(events)
            is_match = known_events == name
            features[f"only_{name}"] = is_match.cast("int")
            for event in events[1:]:
                features[f"{event}_of_{name}"] = F.when(
                    is_match, F.col(event) - reference_year
                ).otherwise(0)
    return features
