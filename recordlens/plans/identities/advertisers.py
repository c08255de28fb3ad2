"""Entity resolution for advertiser names, using only the ads.

A person's surname, given names, honorific and main trade are stable across moves and partnerships,
but an ad prints only some of them. Missing attributes are imputed from the most similar mentions,
preferring those in the same town. Mentions with equal attributes then resolve to one person. This
needs no pairwise comparison of mentions and does not read the manually assigned labels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.functions.names import honorific, tokenize_name
from recordlens.functions.places import text_key, town_key
from recordlens.functions.text import pieces
from recordlens.operators.cleaning import compute_once
from recordlens.operators.joins import join_lookup, join_by_key, salted_enrich
from recordlens.operators.votes import impute_by_weighted_mode
from recordlens.settings import Study
from recordlens.sources.scratch import checkpoint, temporary_tables

_NAME_DETAIL_COLUMNS = ["first_name", "middle", "honorific"]
_PROFILE_COLUMNS = ["surname", "initial", *_NAME_DETAIL_COLUMNS, "trade"]


def resolve_individuals(ads: DataFrame, study: Study) -> DataFrame:
    """Resolve each name mention (``row_id``, ``position``, ``name``) in the ads to a ``person``."""
    mentions = checkpoint(_extract_mentions(ads, study))
    with temporary_tables(ads.sparkSession) as materialize:
        profiles = materialize(
            mentions.groupBy("profile", *_PROFILE_COLUMNS, "town").count()
        )
        short_name_cols = ["surname", "initial"]
        full_name_cols = ["surname", "initial", *_NAME_DETAIL_COLUMNS]
        for columns, groupings in (
            (
                ["trade"],
                [
                    [*full_name_cols, "town"],
                    full_name_cols,
                    [*short_name_cols, "town"],
                    short_name_cols,
                ],
            ),
            (
                _NAME_DETAIL_COLUMNS,
                [[*short_name_cols, "trade", "town"], [*short_name_cols, "trade"]],
            ),
        ):
            profiles = materialize(
                impute_by_weighted_mode(
                    profiles, "profile", "count", columns, groupings
                )
            )
        person_key = F.concat_ws(
            "|", *[F.coalesce(column, F.lit("")) for column in _PROFILE_COLUMNS]
        )
        persons = checkpoint(
            _resolve_surname_only_profiles(profiles.withColumn("person", person_key))
        )
    counts = persons.select("profile", "count")
    resolved = salted_enrich(
        mentions, persons, "profile", counts=counts, spread_by=["row_id"]
    )
    return resolved.select("row_id", "position", "name", "person")


def _extract_mentions(ads: DataFrame, study: Study) -> DataFrame:
    """Return one row per name in each ad, with its attributes and a composite ``profile`` key."""
    exploded = ads.select(
        "row_id",
        "job_title",
        "city",
        F.posexplode(pieces("name")).alias("index", "name"),
    )
    given_names = F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0)))
    first_name = F.get(given_names, 0)
    middle_name = F.get(given_names, 1)
    first_title = F.upper(
        F.regexp_replace(F.substring_index("job_title", ";", 1), r"\P{L}", "")
    )
    attributes = {
        "surname": F.coalesce(F.try_element_at("words", F.lit(-1)), text_key("name")),
        "initial": F.left(first_name, F.lit(1)),
        "first_name": F.when(F.length(first_name) > 1, first_name),
        "middle": F.left(middle_name, F.lit(1)),
        "honorific": _null_if_empty(honorific("name")),
        # In a partnership, the first job title is the trade of the first person named.
        "trade": F.when(F.col("index") == 0, _null_if_empty(first_title)),
        "town": town_key("city", study.town_aliases),
    }
    parsed = compute_once(exploded, words=tokenize_name("name")).withColumns(attributes)
    position = F.col("index") + 1
    profile = F.array_join(F.array(*attributes), "|", "")
    return parsed.select(
        "row_id",
        position.alias("position"),
        "name",
        profile.alias("profile"),
        *attributes
    )


def _resolve_surname_only_profiles(profiles: DataFrame) -> DataFrame:
    """Return each ``profile`` with its ``count`` and ``person``, resolving surname-only profiles.

    For example, "Miss Hem" resolves to the Hem with the same trade in one of her towns and no
    conflicting honorific, provided there is exactly one.
    """
    join_keys = ["surname", "trade", "town", "honorific"]
    is_surname_only = F.isnull("initial")
    min_max_aggs = F.min("person").alias("least"), F.max("person").alias("greatest")
    candidates = profiles.filter(~is_surname_only).groupBy(join_keys).agg(*min_max_aggs)
    surname_only = profiles.filter(is_surname_only).withColumn(
        "honorific", F.explode(F.array("honorific", F.lit(None)))
    )
    unique_matches = (
        join_by_key(surname_only, candidates, join_keys, nulls_match=True)
        .groupBy("person")
        .agg(F.when(F.min("least") == F.max("greatest"), F.min("least")).alias("meant"))
    )
    joined = join_lookup(profiles, unique_matches, "person")
    return joined.select(
        "profile", "count", F.coalesce("meant", "person").alias("person")
    )


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))
