"""Blocking keys and features for matching printed names to researched people with an equi-join.

A *mention* is a printed name with a place and a year. A *blocking key* (the ``heading`` column)
combines a given-name variant, a surname and a place. Each person gets a key for every form in which
they could appear in print, and each mention gets a key for its name at each of its place levels.

The keys are highly redundant, so only their component columns are stored and shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.functions.dates import parse_partial_date
from recordlens.functions.names import (
    given_name_variants,
    given_name_style,
    honorific,
    tokenize_name,
)
from recordlens.functions.places import text_key, town_key
from recordlens.functions.text import to_string_or_default, first_list_item, pieces
from recordlens.operators.cleaning import compute_once, explode_delimited_zipped
from recordlens.settings import Study

MENTION_COLUMNS = ["surname", "given", "honorific", "town", "street", "year"]


def add_mention_columns(df: DataFrame, address_col: str, study: Study) -> DataFrame:
    """Add the ``MENTION_COLUMNS`` to a DataFrame with name, city and year columns."""
    given_names = F.slice("words", 1, F.greatest(F.array_size("words") - 1, F.lit(0)))
    return compute_once(
        df.withColumn("words", tokenize_name("name")),
        surname=to_string_or_default(F.try_element_at("words", F.lit(-1)), missing=""),
        given=F.array_join(given_names, " "),
        honorific=honorific("name"),
        **_build_place_columns(address_col, study),
    ).drop("words")


def printed() -> Column:
    """Build a year-independent key from a mention's name and place."""
    most_specific_key = _blocking_key(
        "given", "surname", F.concat_ws("\n", "town", "street")
    )
    return F.concat_ws("\n", "honorific", _place_detail_level(), most_specific_key)


def mention_blocking_keys() -> Column:
    """Return a mention's blocking keys, from the least to the most specific place."""
    return _known([_blocking_key("given", "surname", place) for place in _places()])


def build_mention_features(study: Study) -> dict[str, Column]:
    """Build a mention's features: given-name style, place detail level and main-town flag."""
    return {
        "style": given_name_style(F.col("given")),
        "detail": _place_detail_level(),
        "in_main_town": F.array_contains(
            _known(_places()), study.directory_town.upper()
        ),
    }


def count_labelled_names(ads: DataFrame) -> DataFrame:
    """Count the ``ads`` per distinct advertiser name, place, year and label."""
    return (
        explode_delimited_zipped(ads, ["name", "name_id"], "position")
        .dropna(subset=["name", "name_id"])
        .groupBy("name", "address", "city", "year", "name_id")
        .agg(F.count("*").alias("ads"))
    )


def build_person_profiles(
    people: DataFrame, person_id: Column, study: Study
) -> DataFrame:
    """Extract each ``person``'s given names, surnames, town, street and life event years.

    A researched name consists of the given name, any initials, the birth surname and any married
    surnames.
    """
    remaining_tokens = F.slice("words", 2, F.array_size("words"))
    initials = F.filter(remaining_tokens, lambda token: F.length(token) == 1)
    parsed = compute_once(
        people.withColumn("words", tokenize_name("name")),
        given=F.concat(F.slice("words", 1, 1), initials),
        own=F.filter(remaining_tokens, lambda token: F.length(token) > 1),
    )
    spouse_surnames = F.transform(
        F.coalesce(pieces("spouse"), F.array()),
        lambda spouse: F.try_element_at(tokenize_name(spouse), F.lit(-1)),
    )
    return parsed.select(
        person_id.alias("person"),
        F.get("given", 0).alias("first_name"),
        F.col("given").alias("given_names"),
        F.array_compact(F.array_union("own", spouse_surnames)).alias("surnames"),
        F.size("own").alias("own_surnames"),
        *[
            column.alias(name)
            for name, column in _build_place_columns("address", study).items()
        ],
        F.year(parse_partial_date("birth_date")).alias("born"),
        F.year(parse_partial_date(first_list_item("marriage_date"))).alias("married"),
        F.year(parse_partial_date("death_date")).alias("died"),
    ).distinct()


def explode_surnames(persons: DataFrame) -> DataFrame:
    """Explode person profiles into one row per ``surname``, with its ``surname_kind``."""
    surname_kind = (
        F.when(F.col("index") >= F.col("own_surnames"), "of_spouse")
        .when(F.col("index") > 0, "married")
        .otherwise("at_birth")
    )
    return (
        persons.select("*", F.posexplode("surnames").alias("index", "surname"))
        .withColumn("surname_kind", surname_kind)
        .drop("index", "surnames", "own_surnames")
    )


def explode_blocking_keys(persons: DataFrame) -> DataFrame:
    """Explode the output of ``explode_surnames`` into one row per blocking key (``heading``)."""
    return (
        persons.withColumn(
            "given", F.explode(given_name_variants(F.col("given_names")))
        )
        .withColumn("place", F.explode(_known(_places())))
        .withColumn("heading", _blocking_key("given", "surname", "place"))
    )


def _build_place_columns(address_col: str, study: Study) -> dict[str, Column]:
    """Build ``town`` and ``street``. A street is meaningless without a town, so it is then null."""
    street = F.when(F.isnotnull("city"), text_key(address_col))
    return {"town": town_key("city", study.town_aliases), "street": street}


def _places() -> list[Column]:
    """Return the place levels from least to most specific: anywhere, town, street address."""
    return [F.lit(""), F.col("town"), F.concat_ws("\n", "town", "street")]


def _place_detail_level() -> Column:
    """Return the number of ``_places`` levels that are known for a row."""
    return F.when(F.isnull("town"), 1).when(F.isnull("street"), 2).otherwise(3)


def _known(values_by_level: list[Column]) -> Column:
    return F.slice(F.array(*values_by_level), 1, _place_detail_level())


def _blocking_key(
    given: Column | str, surname: Column | str, place: Column | str
) -> Column:
    """Join the parts with newlines. Tokens never contain one, so distinct parts cannot collide."""
    return F.concat_ws(
        "\n",
        *[to_string_or_default(part, missing="") for part in (given, surname, place)],
    )
