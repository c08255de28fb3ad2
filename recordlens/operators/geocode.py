"""Geocoding by joining to a gazetteer, a table of ``address``, ``lon`` and ``lat``."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from recordlens.functions.places import is_valid_lon_lat, text_key
from recordlens.operators.joins import (
    bucketed_enrich,
    join_lookup,
    join_by_key,
    salted_enrich,
)
from recordlens.operators.sizes import fits_broadcast
from recordlens.operators.summaries import row_count
from recordlens.sources.buckets import is_bucketed

# Minimum row count for a hot address, and the maximum number of hot addresses to broadcast.
_BUSY_ROWS, _MOST_BUSY_ADDRESSES = 5, 250_000


def build_position_lookup(gazetteer: DataFrame) -> DataFrame:
    """Return one ``address_key``, ``lon`` and ``lat`` row per address with a valid entry.

    Duplicates are resolved deterministically by keeping the westernmost, then southernmost, entry.
    """
    valid_entries = gazetteer.filter(
        is_valid_lon_lat(F.col("lon"), F.col("lat")) & (F.trim("address") != "")
    )
    deduplicated = valid_entries.groupBy(text_key("address").alias("address_key")).agg(
        F.min(F.struct("lon", "lat")).alias("position")
    )
    return deduplicated.select("address_key", "position.*")


def filter_gazetteer_by_addresses(
    rows: DataFrame, address: Column | str, gazetteer: DataFrame
) -> DataFrame:
    """Keep the gazetteer entries referenced by ``rows``. With few addresses, it is not shuffled."""
    address_keys = rows.select(text_key(address).alias("asked")).distinct()
    return gazetteer.join(
        address_keys, text_key("address") == F.col("asked"), "left_semi"
    )


def geocode(
    rows: DataFrame,
    address: Column | str,
    positions: DataFrame,
    prefix: str = "",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Append ``<prefix>lon`` and ``<prefix>lat`` from ``build_position_lookup``, null if unmatched.

    Matching ignores case and spacing, and the row count is preserved. Passing ``counts`` of rows
    per address key skips the pass that detects hot addresses. A bucketed ``positions`` table is
    not shuffled.
    """
    lookup = positions.select("address_key", "lon", "lat").toDF(
        "_address", f"{prefix}lon", f"{prefix}lat"
    )
    keyed = rows.withColumn("_address", text_key(address))
    join_fn = (
        bucketed_enrich if is_bucketed(positions, "address_key") else salted_enrich
    )
    return join_fn(keyed, lookup, "_address", counts=counts).drop("_address")


def count_addresses(
    rows: DataFrame, address: Column | str, weight: str | None = None
) -> DataFrame:
    """Return each ``address_key`` with its row count, or its total weight, as ``rows``."""
    return rows.groupBy(text_key(address).alias("address_key")).agg(
        row_count(weight).alias("rows")
    )


def geocode_address_counts(counts: DataFrame, positions: DataFrame) -> DataFrame:
    """Left join positions onto the output of ``count_addresses``.

    The result holds all the gazetteer data the counted rows need, which is often a small subset.
    """
    return counts.join(positions, "address_key", "left")


def geocode_with_skew_handling(
    rows: DataFrame, address: Column | str, geocoded_counts: DataFrame
) -> DataFrame:
    """Geocode rows using their ``geocode_address_counts`` result, which should be materialized.

    If a bounded number of hot addresses account for most rows, those use a broadcast join. The
    input is then scanned twice, and only the rows of the remaining addresses are shuffled.

    Rare addresses are often typos missing from the gazetteer. If there are no more matched
    addresses than hot ones, the matched ones are broadcast instead, and the input is scanned once
    with no shuffle.
    """

    def broadcast_positions(positions: DataFrame) -> DataFrame:
        return F.broadcast(
            positions.select(F.col("address_key").alias("_address"), "lon", "lat")
        )

    counts = geocoded_counts.select("address_key", "rows")
    histogram = (
        []
        if fits_broadcast(geocoded_counts)
        else _collect_address_histogram(geocoded_counts)
    )
    threshold = _get_hot_address_threshold(histogram)
    if threshold is None:
        return geocode(rows, address, geocoded_counts, counts=counts)

    keyed = rows.withColumn("_address", text_key(address))
    num_hot_addresses = sum(
        entry.addresses for entry in histogram if entry.rows >= threshold
    )
    if sum(entry.found for entry in histogram) <= num_hot_addresses:
        return join_lookup(
            keyed, broadcast_positions(filter_geocoded(geocoded_counts)), "_address"
        ).drop("_address")

    is_hot = F.col("rows") >= threshold
    hot_positions = broadcast_positions(geocoded_counts.filter(is_hot))
    hot_geocoded, remaining = (
        join_by_key(keyed, hot_positions, "_address", how, nulls_match=True).drop(
            "_address"
        )
        for how in ("inner", "left_anti")
    )
    # The broadcast already covers the skewed keys, so pass empty counts to skip hot key detection.
    remaining_geocoded = geocode(
        remaining, address, geocoded_counts.filter(~is_hot), counts=counts.limit(0)
    )
    return hot_geocoded.unionByName(remaining_geocoded)


def _collect_address_histogram(geocoded_counts: DataFrame) -> list[Row]:
    """Count all ``addresses`` and matched ones (``found``) per ``rows`` value, largest first."""
    # Safe to collect: n rows yield fewer than sqrt(2n) distinct counts.
    aggs = F.count("*").alias("addresses"), F.count("lon").alias("found")
    return sorted(geocoded_counts.groupBy("rows").agg(*aggs).collect(), reverse=True)


def _get_hot_address_threshold(histogram: list[Row]) -> int | None:
    """Return the minimum row count of a hot address, or None if they cover under half the rows."""
    threshold = None
    num_hot_addresses = 0
    covered_rows = 0
    for frequency, count, _ in histogram:
        if frequency < _BUSY_ROWS or num_hot_addresses + count > _MOST_BUSY_ADDRESSES:
            break
        threshold = frequency
        num_hot_addresses = num_hot_addresses + count
        covered_rows = covered_rows + frequency * count
    return (
        threshold
        if 2 * covered_rows
        >= sum(frequency * count for frequency, count, _ in histogram)
        else None
    )


def filter_geocoded(points: DataFrame) -> DataFrame:
    """Keep the rows that have both a ``lon`` and a ``lat``."""
    return points.dropna(subset=["lon", "lat"])


def compute_bounding_box(
    points: DataFrame, padding: float = 0.0, weight: str | None = None
) -> DataFrame:
    """Return one row with the geocoded ``markers`` count and their west, south, east and north.

    An axis with zero extent is widened by ``padding`` at both ends, so that a map can zoom to it.
    Each row counts as one marker, or as the value of its ``weight`` column.
    """

    def axis_padding(axis: str) -> Column:
        return F.when(F.min(axis) == F.max(axis), padding).otherwise(0.0)

    return filter_geocoded(points).agg(
        row_count(weight).alias("markers"),
        (F.min("lon") - axis_padding("lon")).alias("west"),
        (F.min("lat") - axis_padding("lat")).alias("south"),
        (F.max("lon") + axis_padding("lon")).alias("east"),
        (F.max("lat") + axis_padding("lat")).alias("north"),
    )
