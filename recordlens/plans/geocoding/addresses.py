"""Geocoding of ad and directory listing addresses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.functions.places import great_circle_km, text_key
from recordlens.functions.text import concat_non_null, replace_values
from recordlens.operators.geocode import (
    count_addresses,
    geocode,
    geocode_with_skew_handling,
    geocode_address_counts,
    filter_geocoded,
)
from recordlens.operators.jitter import add_noise, compute_jitter_from_gaps
from recordlens.operators.skew import estimate_key_counts
from recordlens.settings import Study
from recordlens.sources.scratch import checkpoint

_HOUSE_NUMBER_PATTERN = r"\A[0-9]+ "


def geocode_ad_addresses(ads: DataFrame, positions: DataFrame) -> DataFrame:
    """Build each ad's ``location`` from its non-null address parts and geocode it."""
    return geocode(_build_locations(ads), "location", positions)


def jitter_ad_positions(
    ads: DataFrame, positions: DataFrame, study: Study
) -> DataFrame:
    """Return the original position, jitter amounts and jittered position of each geocoded ad."""
    ad_positions = checkpoint(
        geocode_address_counts(
            count_addresses(_build_locations(ads), "location"), positions
        )
    )
    amounts = compute_jitter_from_gaps(ad_positions, study.jitter_factor)
    points = filter_geocoded(
        geocode_with_skew_handling(_build_locations(ads), "location", ad_positions)
    ).select(
        "row_id",
        *amounts,
        *[F.lit(amount).alias(f"{axis}_amount") for axis, amount in amounts.items()],
        *[F.col(axis).alias(f"new_{axis}") for axis in amounts],
    )
    noise_amounts = {f"new_{axis}": amount for axis, amount in amounts.items()}
    return add_noise(points, noise_amounts, study.seed, key=["row_id"])


def as_near_as_known(
    df: DataFrame, key: Sequence[str], positions: DataFrame, study: Study
) -> DataFrame:
    """Geocode each row by its address, falling back to its street and then its town.

    Returns the ``key`` columns, which must be unique, the position, and the match ``level``:
    ``address``, ``street``, ``town`` or ``none``. All three lookups share a single join.
    """
    town = F.concat(replace_values("city", study.town_aliases), F.lit(", "), "state")
    street = F.when(
        F.col("address").rlike(_HOUSE_NUMBER_PATTERN),
        F.regexp_replace("address", _HOUSE_NUMBER_PATTERN, ""),
    )
    attempts = {
        "address": F.concat("address", F.lit(", "), town),
        "street": F.concat(street, F.lit(", "), town),
        "town": town,
    }
    candidates = df.select(
        *key, F.posexplode(F.array(*attempts.values())).alias("attempt", "text")
    )
    # Keep the last attempt even when its text is null, so that no input row is dropped.
    is_last = F.col("attempt") == len(attempts) - 1
    geocoded = geocode(
        candidates.filter(F.isnotnull("text") | is_last), "text", positions
    )

    matched_attempt = F.when(F.isnotnull("lon"), F.col("attempt"))
    level = F.coalesce(
        F.get(F.lit(list(attempts)), F.min(matched_attempt)), F.lit("none")
    ).alias("level")
    position = [F.min_by(axis, matched_attempt).alias(axis) for axis in ("lon", "lat")]
    return (
        geocoded.filter(matched_attempt.isNotNull() | is_last)
        .groupBy(*key)
        .agg(level, *position)
    )


def find_distance_outliers(
    listings: DataFrame, positions: DataFrame, limit_km: float
) -> DataFrame:
    """Return the distinct complete addresses more than ``limit_km`` from their town's position."""
    address_cols = ["street_address", "city", "state"]
    addresses = (
        listings.dropna(subset=address_cols)
        .groupBy(address_cols)
        .agg(F.count("*").alias("entries"))
    )
    geocoded = addresses
    for prefix, text in {
        "": concat_non_null(*address_cols),
        "town_": concat_non_null("city", "state"),
    }.items():
        key_counts = estimate_key_counts(listings, text_key(text))
        geocoded = geocode(geocoded, text, positions, prefix, key_counts)
    distance = great_circle_km(*map(F.col, ("lon", "lat", "town_lon", "town_lat")))
    with_distance = geocoded.select(*addresses.columns, distance.alias("distance_km"))
    return with_distance.filter(F.col("distance_km") > limit_km)


def _build_locations(ads: DataFrame) -> DataFrame:
    return ads.select(
        "row_id", concat_non_null("address", "city", "state").alias("location")
    )
