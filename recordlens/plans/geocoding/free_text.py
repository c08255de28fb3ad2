"""Fuzzy geocoding of misspelt, abbreviated and descriptive addresses.

An address without an exact match is resolved hierarchically: first the town, then the street within
that town, then the house number on that street. Each step is an equi-join on distinct values, so no
address is ever compared with all the entries of a large town.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from recordlens.functions.places import split_address, text_key
from recordlens.functions.text import concat_non_null, replace_values, words
from recordlens.operators.cleaning import compute_once, union_tables
from recordlens.operators.joins import join_lookup, join_by_key, salted_enrich
from recordlens.operators.spelling import one_edit_join
from recordlens.operators.summaries import get_top_labels
from recordlens.settings import Study
from recordlens.sources.scratch import checkpoint, checkpoint_all

# Common street suffix abbreviations, mapped to their full forms.
_STREET_SUFFIXES = {
    "AVE": "AVENUE",
    "CT": "COURT",
    "LN": "LANE",
    "PL": "PLACE",
    "RD": "ROAD",
    "RW": "ROW",
    "SQ": "SQUARE",
    "ST": "STREET",
    "STR": "STREET",
}
_STREET_SUFFIX_PATTERN = "(?:" + "|".join(sorted(set(_STREET_SUFFIXES.values()))) + ")"
_HOUSE_NUMBER_PATTERN = r"\A(?:NO )?([0-9]{1,9})[A-Z]? "
_HOUSES_PER_BLOCK = 1000
_ANY_STATE = ""


def match_gazetteer_entries(
    addresses: DataFrame, positions: DataFrame, study: Study
) -> DataFrame:
    """Match each row's ``address``, ``city`` and ``state`` to the most likely gazetteer entry.

    Adds the entry's ``matched_key``, ``lon`` and ``lat``, and the number of typo ``corrections``
    applied. ``level`` is ``exact`` (matched as typed), ``house`` (same house, written differently),
    ``near_house`` (the nearest known house number), ``street``, ``town`` or ``none``.
    """
    parsed, entries = checkpoint_all(
        _parse_addresses(_match_exact_addresses(addresses, positions), study),
        _parse_entries(positions),
    )
    with_towns = checkpoint(
        _assign_towns(parsed.filter(F.isnull("entry")).drop("entry"), entries)
    )
    with_streets = checkpoint(_resolve_streets(with_towns, entries))

    exact_match_cols = {"level": F.lit("exact"), "corrections": F.lit(0)}
    results = [
        parsed.filter(F.isnotnull("entry")).withColumns(exact_match_cols),
        _geocode_to_street(with_streets.filter(F.isnotnull("street")), entries),
        _geocode_to_town(with_streets.filter(F.isnull("street")), entries),
    ]
    columns = [*addresses.columns, "level", "entry.*", "corrections"]
    return union_tables(*[result.select(columns) for result in results])


def _entry_struct() -> Column:
    return F.struct(F.col("address_key").alias("matched_key"), "lon", "lat").alias(
        "entry"
    )


def _match_exact_addresses(addresses: DataFrame, positions: DataFrame) -> DataFrame:
    """Add the gazetteer ``entry`` for each street address with an exact address key match."""
    key = F.when(
        F.isnotnull("address"), text_key(concat_non_null("address", "city", "state"))
    )
    keyed = addresses.withColumn("address_key", key)
    lookup = positions.select("address_key", _entry_struct())
    return join_lookup(keyed, lookup, "address_key").drop("address_key")


def _normalize_text(text: Column) -> Column:
    """Uppercase text and strip punctuation. Null becomes an empty string."""
    return F.array_join(words(text), " ")


def _extract_house_number(line: Column) -> Column:
    """Extract the leading house number of a street line, or null if there is none."""
    return F.regexp_extract(line, _HOUSE_NUMBER_PATTERN, 1).try_cast("int")


def _parse_street_line(df: DataFrame, line: Column) -> DataFrame:
    """Split a street line into house ``number`` and ``typed_street``, expanding abbreviations."""
    expanded_words = F.transform(
        words(line), lambda word: replace_values(word, _STREET_SUFFIXES)
    )
    return (
        compute_once(df, line=F.array_join(expanded_words, " "))
        .withColumn("number", _extract_house_number(F.col("line")))
        .withColumn("typed_street", F.regexp_replace("line", _HOUSE_NUMBER_PATTERN, ""))
        .drop("line")
    )


def _parse_addresses(addresses: DataFrame, study: Study) -> DataFrame:
    """Add each address's ``number``, ``typed_street``, ``typed_town`` and ``typed_state``."""
    town = _normalize_text(replace_values("city", study.town_aliases))
    state = _normalize_text(F.col("state"))
    parsed = _parse_street_line(addresses, F.col("address"))
    return parsed.withColumns({"typed_town": town, "typed_state": state})


def _parse_entries(positions: DataFrame) -> DataFrame:
    """Parse each gazetteer ``entry`` into ``town``, ``street`` (empty if absent) and ``number``."""
    line, town_name, state = split_address("address_key")
    entries = _parse_street_line(positions, line).select(
        _normalize_text(town_name).alias("town_name"),
        _normalize_text(state).alias("town_state"),
        F.col("typed_street").alias("street"),
        "number",
        _entry_struct(),
    )
    return entries.withColumn("town", concat_non_null("town_name", "town_state"))


def _select_representative_entries(
    entries: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Select the least specific ``entry`` of each town or street as its representative."""
    sort_key = F.struct("street", "number", "entry")
    return entries.groupBy(*group_cols).agg(F.min(sort_key)["entry"].alias("entry"))


def _find_candidate_matches(
    texts: DataFrame, spellings: DataFrame, scope_col: str, target_col: str
) -> DataFrame:
    """Match each ``text`` exactly within its scope, falling back to matches one edit away.

    ``spellings`` has one row per gazetteer entry and spelling variant of ``target_col``. A spelling
    that maps to several targets resolves to the one with the most ``entries``.
    """
    counts = (
        spellings.filter(F.col("spelling") != "")
        .groupBy(scope_col, "spelling", target_col)
        .agg(F.count("*").alias("entries"))
    )
    lookup = checkpoint(
        get_top_labels(counts, [scope_col, "spelling"], target_col, "entries")
    )
    joined = checkpoint(
        join_lookup(
            texts, lookup.withColumnRenamed("spelling", "text"), [scope_col, "text"]
        )
    )
    exact_matches = joined.filter(F.isnotnull(target_col))

    # Most unmatched texts are descriptions, too long to be one edit from any name in their scope.
    max_lengths = lookup.groupBy(scope_col).agg(
        F.max(F.length("spelling")).alias("longest")
    )
    unmatched = (
        join_by_key(joined.filter(F.isnull(target_col)), max_lengths, scope_col)
        .filter(F.length("text").between(1, F.col("longest") + 1))
        .select(texts.columns)
    )
    fuzzy_matches = one_edit_join(
        unmatched, "text", lookup, "spelling", [scope_col], swaps=True
    ).drop("spelling")
    return exact_matches.withColumn("slips", F.lit(0)).unionByName(
        fuzzy_matches.withColumn("slips", F.lit(1))
    )


def _select_best_match(
    candidates: DataFrame, key_cols: Sequence[str], target_col: str, *extra_cols: str
) -> DataFrame:
    """Select the best candidate per key: fewest edits, then longest text, then most entries.

    A key is dropped as ambiguous if two different corrections tie for first place.
    """
    rank = F.struct("slips", -F.length("text"), -F.col("entries"))
    reverse_rank = F.struct(-F.col("slips"), F.length("text"), "entries")
    best = candidates.groupBy(*key_cols).agg(
        F.min(F.struct(rank, target_col, "slips", *extra_cols)).alias("best"),
        F.max(F.struct(reverse_rank, target_col))[target_col].alias("rival"),
    )
    unambiguous = best.filter(
        (F.col("best.slips") == 0) | (F.col("best")[target_col] == F.col("rival"))
    )
    match_cols = [f"best.{column}" for column in (target_col, *extra_cols)]
    return unambiguous.select(
        *key_cols, *match_cols, F.col("best.slips").alias(f"{target_col}_slips")
    )


def _expand_state_keys(entries: DataFrame) -> DataFrame:
    """Emit each entry under two ``typed_state`` join keys: its own state and the empty string."""
    states = F.array("town_state", F.lit(_ANY_STATE))
    return entries.withColumn("typed_state", F.explode(states))


def _assign_towns(addresses: DataFrame, entries: DataFrame) -> DataFrame:
    """Add each address's most likely gazetteer ``town`` and its edit count, ``town_slips``."""
    has_town = F.col("typed_town") != ""
    resolved = _resolve_towns(addresses.filter(has_town), entries)
    return resolved.unionByName(_infer_towns(addresses.filter(~has_town), entries))


def _resolve_towns(addresses: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the gazetteer ``town`` that best matches each ``typed_town``."""
    key_cols = ["typed_state", "typed_town"]
    spellings = _expand_state_keys(entries).withColumn("spelling", F.col("town_name"))
    texts = (
        addresses.select(key_cols).distinct().withColumn("text", F.col("typed_town"))
    )
    towns = _select_best_match(
        _find_candidate_matches(texts, spellings, "typed_state", "town"),
        key_cols,
        "town",
    )
    join_key = {"place": concat_non_null(*key_cols)}
    towns = towns.withColumns(join_key).drop(*key_cols)
    return salted_enrich(addresses.withColumns(join_key), towns, "place").drop("place")


def _infer_towns(addresses: DataFrame, entries: DataFrame) -> DataFrame:
    """Infer a missing ``town`` when exactly one town in the state has the address's street."""
    key_cols = ["typed_state", "typed_street"]
    towns = (
        _expand_state_keys(entries.filter(F.col("street") != ""))
        .groupBy("typed_state", F.col("street").alias("typed_street"))
        .agg(F.min("town").alias("town"), F.max("town").alias("last_town"))
    )
    unambiguous_towns = towns.filter(F.col("town") == F.col("last_town")).select(
        *key_cols, "town"
    )
    return join_lookup(addresses, unambiguous_towns, key_cols).withColumn(
        "town_slips", F.lit(0)
    )


def _resolve_streets(addresses: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the gazetteer ``street``, even if its suffix is omitted or it is inside a description."""
    key_cols = ["town", "typed_street"]
    variants = F.array_distinct(
        F.array(
            "street", F.regexp_replace("street", rf" {_STREET_SUFFIX_PATTERN}\z", "")
        )
    )
    spellings = entries.select("town", "street", F.explode(variants).alias("spelling"))

    max_word_counts = entries.groupBy("town").agg(
        F.max(F.size(F.split("street", " "))).alias("most_words")
    )
    lines = join_by_key(addresses.select(key_cols).distinct(), max_word_counts, "town")
    texts = _extract_street_phrases(lines).select(*key_cols, "text", "inner")
    candidates = _find_candidate_matches(texts, spellings, "town", "street")
    joined = join_lookup(
        addresses, _select_best_match(candidates, key_cols, "street", "inner"), key_cols
    )
    return joined.withColumn("number", F.coalesce("inner", "number")).drop("inner")


def _extract_street_phrases(lines: DataFrame) -> DataFrame:
    """Extract candidate street names (``text``) and any house number before them (``inner``).

    Candidates are the whole ``typed_street`` and each n-gram in it that ends in a street suffix. A
    typo can split a word, so an n-gram may be one word longer than the town's ``most_words``.
    """
    end, length = F.col("end"), F.col("length")
    suffix_positions = F.transform(
        "words", lambda word, i: F.when(word.isin(*_STREET_SUFFIXES.values()), i + 1)
    )
    max_length = F.least(end, F.col("most_words") + 1)
    ngrams = (
        lines.withColumn("words", F.split("typed_street", " "))
        .withColumn("end", F.explode(F.filter(suffix_positions, lambda pos: pos > 1)))
        .withColumn("length", F.explode(F.sequence(F.lit(2), max_length)))
        .withColumn(
            "text", F.array_join(F.slice("words", end - length + 1, length), " ")
        )
        .withColumn(
            "inner",
            _extract_house_number(
                F.concat(F.get("words", end - length - 1), F.lit(" "))
            ),
        )
    )
    full_lines = lines.withColumn("text", F.col("typed_street"))
    return full_lines.unionByName(
        ngrams.filter("text <> typed_street"), allowMissingColumns=True
    )


def _geocode_to_town(addresses: DataFrame, entries: DataFrame) -> DataFrame:
    """Geocode addresses without a matched street to their town, if that was matched."""
    is_matched = F.isnotnull("entry")
    return salted_enrich(
        addresses, _select_representative_entries(entries, ["town"]), "town"
    ).withColumns(
        {
            "level": F.when(is_matched, "town").otherwise("none"),
            "corrections": F.when(is_matched, F.col("town_slips")),
        }
    )


def _geocode_to_street(addresses: DataFrame, entries: DataFrame) -> DataFrame:
    """Geocode addresses on a matched street to the nearest house, falling back to the street."""
    street_key = ["town", "street"]
    distance = F.col("house.distance")
    level = (
        F.when(distance == 0, "house")
        .when(distance > 0, "near_house")
        .otherwise("street")
    )
    joined = join_lookup(
        _add_nearest_house(addresses, entries),
        _select_representative_entries(entries, street_key),
        street_key,
    )
    return joined.withColumns(
        {
            "level": level,
            "entry": F.coalesce("house.entry", "entry"),
            "corrections": F.col("town_slips") + F.col("street_slips"),
        }
    )


def _add_nearest_house(addresses: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the ``house`` with the closest number on the street.

    Each street is partitioned into blocks of house numbers that are searched in parallel. Each
    block's first and last known house is then propagated to the surrounding blocks.
    """
    street_key = ["town", "street"]
    house_key = ["town", "street", "number"]
    house_numbers = (
        addresses.select(house_key)
        .unionByName(entries, allowMissingColumns=True)
        .dropna(subset=house_key)
        .groupBy(house_key)
        .agg(F.min("entry").alias("entry"))
        .withColumn("known", F.when(F.isnotnull("entry"), F.struct("number", "entry")))
        .withColumn("block", F.floor(F.col("number") / _HOUSES_PER_BLOCK))
    )

    def preceding_window(order: Column) -> WindowSpec:
        return (
            Window.partitionBy(street_key)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    block_neighbors = house_numbers.groupBy(*street_key, "block").agg(
        F.max(F.max("known")).over(preceding_window(F.asc("block"))).alias("below"),
        F.min(F.min("known")).over(preceding_window(F.desc("block"))).alias("above"),
    )
    block_window = Window.partitionBy(*street_key, "block")
    below = F.coalesce(
        F.max("known").over(block_window.orderBy(F.asc("number"))), "below"
    )
    above = F.coalesce(
        F.min("known").over(block_window.orderBy(F.desc("number"))), "above"
    )

    def with_distance(house: Column) -> Column:
        distance = F.abs(house["number"] - F.col("number")).alias("distance")
        return F.when(
            house.isNotNull(), F.struct(distance, house["entry"].alias("entry"))
        )

    nearest_house = F.least(with_distance(below), with_distance(above)).alias("house")
    return join_lookup(
        addresses,
        house_numbers.join(block_neighbors, [*street_key, "block"]).select(
            *house_key, nearest_house
        ),
        house_key,
    )
