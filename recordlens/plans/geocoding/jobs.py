"""Jobs that use or maintain the gazetteer.

Addresses are joined on their *address key*: the uppercased text with repeated spaces collapsed.
Gazetteer entries with missing or out-of-range coordinates are ignored, and valid duplicates are
resolved by keeping the westernmost, so a lookup never adds or drops rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.operators.sizes import ensure_parallelism
from recordlens.plans.geocoding import upkeep
from recordlens.plans.geocoding.addresses import (
    as_near_as_known,
    geocode_ad_addresses,
    find_distance_outliers,
    jitter_ad_positions,
)
from recordlens.plans.geocoding.free_text import match_gazetteer_entries
from recordlens.plans.geocoding.index import read_positions
from recordlens.plans.inputs import Inputs
from recordlens.plans.maps.points import POINT_LAYERS
from recordlens.settings import DEFAULT_STUDY, Study
from recordlens.sources.outputs import Outputs
from recordlens.sources.replies import parse_replies
from recordlens.sources.scratch import checkpoint
from recordlens.sources.tables import read_table, read_tables


def geocode_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Geocode the address of every ad.

    Returns:
        ``row_id``, the ``location`` built from the ad's non-null address, city and state, and its
        ``lon`` and ``lat``, which are null if the gazetteer has no match.
    """
    ads = read_table(spark, input_dir, "ads")
    return geocode_ad_addresses(ads, read_positions(spark, input_dir))


def geocode_with_fallback(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Geocode every ad at the most precise level available: address, street or town.

    The street is the address without its house number. The study's town aliases apply.

    Returns:
        ``row_id``, ``lon``, ``lat`` and the match ``level``: ``address``, ``street``, ``town`` or
        ``none``.
    """
    ads = read_table(spark, input_dir, "ads")
    return as_near_as_known(ads, ["row_id"], read_positions(spark, input_dir), study)


def geocode_free_text(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Fuzzy-match misspelt, abbreviated or descriptive addresses to the gazetteer.

    Expands abbreviations, tolerates one typo each in the town and the street, extracts street names
    from descriptions, and infers a missing town when the street is unique to one town.

    Returns:
        Each distinct ``address``, ``city`` and ``state`` of the ads and the directory with its
        number of ``mentions``; the entry's ``matched_key``, ``lon`` and ``lat``; the number of
        ``corrections`` applied; and the match ``level``: ``exact``, ``house``, ``near_house``,
        ``street``, ``town`` or ``none``.
    """
    ads, listings, gazetteer = read_tables(
        spark, input_dir, "ads", "listings", "gazetteer"
    )
    address_cols = ["address", "city", "state"]
    mentions = ads.select(address_cols).union(
        listings.select("street_address", "city", "state")
    )
    addresses = mentions.groupBy(address_cols).agg(F.count("*").alias("mentions"))
    return match_gazetteer_entries(addresses, read_positions(spark, input_dir), study)


def jitter_coordinates(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Add deterministic jitter to ad positions so that map markers do not overlap.

    On each axis the jitter is a small fraction of the smallest gap between distinct positions.

    Returns:
        Per geocoded ad: ``row_id``, ``lon`` and ``lat``, the maximum offset on each axis
        (``lon_amount``, ``lat_amount``), and ``new_lon`` and ``new_lat``.
    """
    ads = read_table(spark, input_dir, "ads")
    return jitter_ad_positions(ads, read_positions(spark, input_dir), study)


def geocode_outliers(
    spark: SparkSession, input_dir: str, limit_km: float = 5.0
) -> DataFrame:
    """Flag directory addresses that geocode suspiciously far from their own town.

    Returns:
        Each ``street_address``, ``city`` and ``state`` over ``limit_km`` from the town's position,
        with its number of ``entries`` and the great-circle ``distance_km``.
    """
    listings = read_table(spark, input_dir, "listings")
    return find_distance_outliers(listings, read_positions(spark, input_dir), limit_km)


def geocode_backlog(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List the addresses still to be geocoded for the three point maps, without duplicates.

    Returns:
        Per ``address_key``, the number of rows that need it (``listing_rows``, ``ad_rows`` and
        ``person_rows``), and whether it was ``tried`` before without a valid result.
    """
    inputs = Inputs(spark, input_dir)
    address_counts = {
        f"{layer.subject}_rows": layer.addresses(inputs, study)
        for layer in POINT_LAYERS
    }
    return upkeep.find_missing_addresses(
        address_counts, read_table(spark, input_dir, "gazetteer")
    )


def gazetteer_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert geocoder replies into the stored gazetteer, keeping the latest valid one per address.

    The output ``gazetteer`` has one row per address key. Invalid replies are written to
    ``rejected_replies`` and never remove an existing position. The job is idempotent.

    Returns:
        Per ``address_key``, its ``lon`` and ``lat``, the ``reply_id`` that they came from, and the
        ``action`` relative to the input gazetteer: ``kept``, ``updated`` or ``inserted``.
    """
    raw_replies = read_table(spark, input_dir, "geocoder_replies")
    outputs = Outputs(spark, output_dir)
    replies = checkpoint(parse_replies(ensure_parallelism(raw_replies)))
    entries = upkeep.union_gazetteer_entries(read_positions(spark, input_dir), replies)
    written_tables = outputs.replace_tables(
        gazetteer=upkeep.upsert_entries(
            outputs.read_table("gazetteer", entries.schema), entries
        ),
        rejected_replies=replies.filter(~F.col("good"))
        .select(*raw_replies.columns, "status")
        .distinct(),
    )
    return upkeep.classify_upsert_actions(written_tables["gazetteer"])
