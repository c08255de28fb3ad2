"""Probabilistic record linkage of directory entries to researched people.

Match *evidence* for a mention comes from two sources. The first is the people sheet: persons who
share a blocking key with the mention. Tied candidates are aggregated into one evidence row, so a
common surname in a large town never produces a cross product of its entries and persons. The second
is the label of the ads that have the same printed name and place.

Ads are labelled mentions, so they also serve as training data for estimating the precision of each
feature combination. To prevent label leakage, they are split into two folds (the ``audience``
column): even-year ads only use labels from odd years, and vice versa. Directory entries use both.

All evidence for a mention shares its surname, so mentions and persons are shuffled once on that key.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from recordlens.functions.text import concat_with_default
from recordlens.operators.colocation import compute_colocated
from recordlens.operators.joins import join_lookup, join_by_key, salted_enrich
from recordlens.plans.identities.links import compute_label_coverage, find_near_matches
from recordlens.plans.models.mentions import (
    MENTION_COLUMNS,
    build_person_profiles,
    mention_blocking_keys,
    count_labelled_names,
    build_mention_features,
    printed,
    explode_blocking_keys,
    explode_surnames,
    add_mention_columns,
)
from recordlens.settings import Study
from recordlens.sources.scratch import checkpoint, checkpoint_all

_MENTION_COLUMNS = [*MENTION_COLUMNS, "audience"]
_COARSE_FEATURES = (
    "ads_say style closeness tied rivalled surname_kind honorific_fits".split()
)
_FINE_FEATURES = [
    *_COARSE_FEATURES,
    "of_working_age",
    "is_married",
    "honorific",
    "detail",
    "in_main_town",
]
_ENTRY_AUDIENCE = -1
_WORKING_AGE_RANGE = (10, 90)
_PRIOR_WEIGHT = 10
_MATCH_THRESHOLD = 0.5


def match_entries(
    listings: DataFrame, people: DataFrame, ads: DataFrame, study: Study
) -> DataFrame:
    """Add the row ID, name and label of the most likely person to each directory entry.

    ``status`` is ``matched`` if ``probability`` is at least 0.5, otherwise ``unlikely``. The person
    columns are null if several candidates tie (``ambiguous``) or there are none (``no_candidate``).
    """
    listing_mentions = add_mention_columns(listings, "street_address", study)
    label_to_person, labelled_names, entries = checkpoint_all(
        _map_labels_to_persons(people, ads),
        count_labelled_names(ads).withColumn(
            "audience", F.zeroifnull(F.pmod("year", F.lit(2)))
        ),
        listing_mentions.withColumn("audience", F.lit(_ENTRY_AUDIENCE)),
    )
    resolved_people = salted_enrich(
        people, label_to_person, "name_id", spread_by=["row_id"]
    )
    advertisers = salted_enrich(labelled_names, label_to_person, "name_id")
    examples, persons = checkpoint_all(
        add_mention_columns(advertisers, "address", study).select(
            *_MENTION_COLUMNS, "bearer", "ads"
        ),
        build_person_profiles(resolved_people, F.coalesce("bearer", "row_id"), study),
    )

    mentions = examples.unionByName(
        entries.select(_MENTION_COLUMNS), allowMissingColumns=True
    )
    with_honorifics = salted_enrich(
        persons,
        checkpoint(_infer_first_name_honorifics(persons, examples)),
        "first_name",
    )
    candidates = explode_surnames(with_honorifics.drop("first_name"))
    evidence = compute_colocated(
        [mentions, candidates], "surname", partial(_build_scoring_evidence, study)
    )
    best_matches = _select_best_matches(_add_match_probability(evidence))

    names = people.select("row_id", "name", "name_id").toDF(
        "person", "person_name", "name_id"
    )
    matched = salted_enrich(
        _add_mention_key(entries), join_lookup(best_matches, names, "person"), "mention"
    )
    return matched.fillna({"status": "no_candidate"}).select(
        *listings.columns,
        "status",
        F.col("person").alias("person_row_id"),
        "person_name",
        "name_id",
        "probability",
    )


def _map_labels_to_persons(people: DataFrame, ads: DataFrame) -> DataFrame:
    """Map each label to its ``bearer``, the lowest row ID of the people with that label.

    A label found only in ads is treated as a typo if it has exactly one near match among the
    unlinked labels of people.
    """
    exact_matches = people.groupBy("name_id").agg(F.min("row_id").alias("bearer"))
    typo_matches = (
        find_near_matches(compute_label_coverage(people, ads))
        .groupBy("ad_name_id")
        .agg(F.min("person_name_id").alias("name_id"), F.count("*").alias("readings"))
        .filter(F.col("readings") == 1)
    )
    return exact_matches.union(
        join_by_key(typo_matches, exact_matches, "name_id").select(
            "ad_name_id", "bearer"
        )
    )


def _add_mention_key(mentions: DataFrame) -> DataFrame:
    """Add ``printed`` and the ``mention`` key. ``audience`` determines which ad labels a row uses."""
    keyed = mentions.withColumn("printed", printed())
    return keyed.withColumn(
        "mention", concat_with_default("audience", "year", "printed")
    )


def _build_scoring_evidence(
    study: Study, mentions: DataFrame, persons: DataFrame
) -> DataFrame:
    """Build the evidence rows and their features for both entries and ads.

    Rows for entries carry ``mention`` and ``person``. Rows for ads carry the number of ads the
    evidence applied to (``tried``) and the number for which it was correct (``right``).
    """
    is_entry = F.col("audience") == _ENTRY_AUDIENCE
    examples = _add_mention_key(mentions.filter(~is_entry))
    distinct_mentions = _add_mention_key(
        mentions.groupBy(_MENTION_COLUMNS).agg(F.sum("ads").alias("tried"))
    )
    with_ad_labels = join_lookup(
        distinct_mentions,
        _get_majority_ad_labels(examples),
        ["surname", "printed", "audience"],
    )
    queries = _build_match_queries(
        with_ad_labels.withColumns(build_mention_features(study))
    )
    evidence = _build_evidence(queries, _find_candidate_persons(mentions, persons))

    join_keys = ["surname", "mention", "person"]
    true_matches = examples.withColumnRenamed("bearer", "person").groupBy(join_keys)
    return join_lookup(
        evidence, true_matches.agg(F.sum("ads").alias("right")), join_keys
    ).select(
        *_FINE_FEATURES,
        *[
            F.when(is_entry, F.col(column)).alias(column)
            for column in ("mention", "person")
        ],
        "tried",
        F.zeroifnull("right").alias("right"),
    )


def _get_majority_ad_labels(examples: DataFrame) -> DataFrame:
    """Return the top-voted ``labelled`` person per printed name and audience; null if unresearched."""
    audiences = F.array(1 - F.col("audience"), F.lit(_ENTRY_AUDIENCE))
    return (
        examples.withColumn("audience", F.explode(audiences))
        .groupBy("surname", "printed", "audience", "bearer")
        .agg(F.sum("ads").alias("votes"))
        .groupBy("surname", "printed", "audience")
        .agg(F.max(F.struct("votes", F.col("bearer").alias("labelled"))).alias("word"))
        .select("surname", "printed", "audience", "word.*")
    )


def _infer_first_name_honorifics(persons: DataFrame, examples: DataFrame) -> DataFrame:
    """Infer ``is_mister`` per ``first_name``: whether ads mostly address such persons as Mr."""
    vote = F.when(F.col("honorific") == "MR", 1).otherwise(-1)
    votes = (
        examples.filter(F.col("honorific") != "")
        .groupBy(F.col("bearer").alias("person"))
        .agg(F.signum(F.sum(vote)).alias("vote"))
    )
    return (
        join_by_key(persons, votes, "person")
        .groupBy("first_name")
        .agg((F.sum("vote") > 0).alias("is_mister"))
    )


def _build_match_queries(mentions: DataFrame) -> DataFrame:
    """Explode mentions into one ``question`` per blocking key, with its place's ``closeness``.

    A mention with an ad label gets an extra row for that label, with null closeness.
    """
    # A mention key starts with its audience, so it never equals a blocking key or joins a candidate.
    keys_with_label = F.array_append(mention_blocking_keys(), F.col("mention"))
    query_keys = F.when(F.isnull("labelled"), mention_blocking_keys()).otherwise(
        keys_with_label
    )
    closeness = F.when(F.col("index") < F.col("detail"), F.col("index"))
    queries = mentions.select("*", F.posexplode(query_keys).alias("index", "heading"))
    return queries.withColumns(
        {"closeness": closeness, "question": concat_with_default("year", "heading")}
    )


def _find_candidate_persons(mentions: DataFrame, persons: DataFrame) -> DataFrame:
    """Return one candidate ``person`` per ``question`` (blocking key and year) and feature group.

    Queries are deduplicated first, so a person joins each key once per year, however many mentions
    share it.
    """
    query_keys = mentions.select(
        "surname", F.explode(mention_blocking_keys()).alias("heading"), "year"
    ).distinct()
    person_features = ["surname_kind", "is_mister", "of_working_age", "is_married"]
    year = F.col("year")
    of_working_age = (year - F.col("born")).between(*_WORKING_AGE_RANGE) & (
        year <= F.col("died")
    )
    # Spark's size estimates ignore the dozens of keys per person, so hint a merge join to avoid a broadcast.
    return (
        join_by_key(
            query_keys,
            explode_blocking_keys(persons).hint("merge"),
            ["surname", "heading"],
        )
        .withColumns(
            {"of_working_age": of_working_age, "is_married": year >= F.col("married")}
        )
        .groupBy(
            "surname",
            concat_with_default("year", "heading").alias("question"),
            *person_features,
        )
        .agg(
            F.min("person").alias("person"),
            (F.min("person") < F.max("person")).alias("tied"),
        )
    )


def _build_evidence(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each mention's ad label and candidates at the most specific place, with features."""
    person = F.when(F.isnull("closeness"), F.col("labelled")).otherwise(F.col("person"))
    joined = join_lookup(queries, candidates, ["surname", "question"]).withColumn(
        "person", person
    )
    # A mention has one candidate per place and feature group, so the window partitions are small.
    mention_window = Window.partitionBy("surname", "mention")
    evidence = joined.filter(F.isnotnull("person")).withColumns(
        {
            "closest": F.max("closeness").over(mention_window),
            "ads_say": _ad_label_agreement(mention_window),
            "honorific_fits": (F.nullif("honorific", F.lit("")) == "MR")
            == F.col("is_mister"),
        }
    )
    eligible_person = F.when(
        ~F.col("honorific_fits").eqNullSafe(False), F.col("person")
    )
    has_multiple_candidates = F.min(eligible_person).over(mention_window) < F.max(
        eligible_person
    ).over(mention_window)
    relevant = evidence.filter(
        F.isnull("closeness") | (F.col("closeness") == F.col("closest"))
    )
    flagged = relevant.withColumn("rivalled", has_multiple_candidates)
    return flagged.select(
        "surname", "mention", "audience", *_FINE_FEATURES, "person", "tried"
    )


def _ad_label_agreement(mention_window: WindowSpec) -> Column:
    """Classify how the two evidence sources agree; null if no ad has the same name and place."""
    is_from_ads = F.isnull("closeness")
    matches_label = F.col("person") == F.col("labelled")
    name_may_match = F.max(~is_from_ads & (matches_label | F.col("tied"))).over(
        mention_window
    )
    return (
        F.when(
            is_from_ads, F.when(name_may_match, "this_name").otherwise("another_name")
        )
        .when(matches_label, "this_person")
        .when(F.isnotnull("labelled"), "another_person")
        .when(F.isnotnull("votes"), "not_researched")
    )


def _add_match_probability(evidence: DataFrame) -> DataFrame:
    """Score the evidence for entries by the precision of the same feature combination on ads.

    Rare combinations are smoothed towards a prior estimated from the coarse features.
    """
    ad_evidence = evidence.filter(F.isnull("mention"))
    entry_evidence = evidence.filter(F.isnotnull("mention"))
    fine_counts = checkpoint(
        ad_evidence.groupBy(_FINE_FEATURES).agg(
            *[F.sum(c).alias(c) for c in ("right", "tried")]
        )
    )
    coarse_priors = fine_counts.groupBy(_COARSE_FEATURES).agg(
        ((F.sum("right") + 1) / (F.sum("tried") + 2)).alias("prior")
    )
    prior = F.coalesce("prior", F.lit(_MATCH_THRESHOLD))
    smoothed_correct = F.zeroifnull("right") + _PRIOR_WEIGHT * prior
    smoothed_total = F.zeroifnull("tried") + _PRIOR_WEIGHT
    unscored = entry_evidence.drop("right", "tried")
    # Safe to broadcast: the features have low cardinality, so these tables do not grow with the data.
    scored = join_lookup(
        unscored, F.broadcast(coarse_priors), _COARSE_FEATURES, nulls_match=True
    )
    scored = join_lookup(
        scored, F.broadcast(fine_counts), _FINE_FEATURES, nulls_match=True
    )
    return scored.withColumn("probability", smoothed_correct / smoothed_total)


def _select_best_matches(evidence: DataFrame) -> DataFrame:
    """Return the ``status``, ``person`` and ``probability`` of each mention's top-ranked evidence."""
    is_unambiguous = ~F.col("tied").eqNullSafe(True) | F.col("ads_say").eqNullSafe(
        "this_person"
    )
    rank_key = F.struct("probability", is_unambiguous.alias("alone"), "person")
    top_ranked = evidence.groupBy("mention").agg(F.max(rank_key).alias("best"))
    best = top_ranked.select("mention", "best.*")
    status = (
        F.when(~F.col("alone"), "ambiguous")
        .when(F.col("probability") < _MATCH_THRESHOLD, "unlikely")
        .otherwise("matched")
    )
    return best.withColumns(
        {"status": status, "person": F.when(F.col("alone"), F.col("person"))}
    )
