"""Gazetteer maintenance: finding addresses to geocode and upserting the geocoder's replies."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.functions.places import is_valid_lon_lat, text_key
from recordlens.operators.cleaning import union_tables


def find_missing_addresses(
    address_counts: Mapping[str, DataFrame], gazetteer: DataFrame
) -> DataFrame:
    """Return the address keys without a position, deduplicated to avoid repeated lookups.

    ``address_counts`` maps output column names to ``count_addresses`` results; each column counts
    the rows that need the key. ``tried`` marks keys whose gazetteer entries are all invalid.
    """
    requests = union_tables(
        *[
            counts.withColumn("user", F.lit(name))
            for name, counts in address_counts.items()
        ]
    )
    request_counts = requests.groupBy("address_key").agg(
        *[
            F.sum((F.col("user") == name).cast("int") * F.col("rows")).alias(name)
            for name in address_counts
        ]
    )
    entries = gazetteer.groupBy(text_key("address").alias("address_key")).agg(
        F.max(is_valid_lon_lat(F.col("lon"), F.col("lat"))).alias("usable")
    )
    missing = request_counts.join(entries, "address_key", "left").filter(
        ~F.col("usable").eqNullSafe(True)
    )
    return missing.select(*request_counts.columns, F.isnotnull("usable").alias("tried"))


def union_gazetteer_entries(positions: DataFrame, replies: DataFrame) -> DataFrame:
    """Union existing positions with valid replies, without deduplicating by address."""
    valid_replies = replies.filter("good").select(
        "address_key", "lon", "lat", "fetched_at", "reply_id"
    )
    return positions.withColumn("in_gazetteer", F.lit(True)).unionByName(
        valid_replies.withColumn("in_gazetteer", F.lit(False)), allowMissingColumns=True
    )


def upsert_entries(existing: DataFrame, entries: DataFrame) -> DataFrame:
    """Merge ``union_gazetteer_entries`` rows into ``existing``, keeping the latest reply per address.

    An address without a reply keeps its known position. Row order and duplicates do not affect the
    result, so the merge is idempotent.
    """
    # Nulls sort first, so any reply outranks an entry that did not come from one.
    latest = F.max(F.struct("fetched_at", "reply_id", "lon", "lat")).alias("latest")
    merged = (
        existing.unionByName(entries)
        .groupBy("address_key")
        .agg(latest, F.max("in_gazetteer").alias("in_gazetteer"))
    )
    return merged.select("*", "latest.*").select(entries.columns)


def classify_upsert_actions(entries: DataFrame) -> DataFrame:
    """Label each position with its upsert ``action``: ``kept``, ``updated`` or ``inserted``."""
    action = (
        F.when(F.isnull("reply_id"), "kept")
        .when(F.col("in_gazetteer"), "updated")
        .otherwise("inserted")
    )
    return entries.select(
        "address_key", "lon", "lat", "reply_id", action.alias("action")
    )
