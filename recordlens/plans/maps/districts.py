"""Density-based clustering of business addresses into districts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.operators.clusters import assign_density_clusters
from recordlens.operators.geocode import (
    count_addresses,
    geocode_address_counts,
    filter_geocoded,
)
from recordlens.operators.joins import join_lookup
from recordlens.sources.scratch import checkpoint


def cluster_districts(
    listings: DataFrame, positions: DataFrame, radius_m: float, min_addresses: int
) -> DataFrame:
    """Return each geocoded listing address with its ``entries``, ``role`` and ``district``."""
    geocoded = geocode_address_counts(
        count_addresses(listings, "street_address"), positions
    )
    addresses = filter_geocoded(geocoded).selectExpr(
        "address_key", "lon", "lat", "rows AS entries"
    )
    clustered = assign_density_clusters(
        checkpoint(addresses), "address_key", radius_m / 1000, min_addresses
    )
    districts = clustered.withColumnRenamed("cluster", "district")
    sizes = districts.groupBy("district").agg(
        F.sum("entries").alias("district_entries")
    )
    return join_lookup(districts, sizes, "district").select(
        *districts.columns, "district_entries"
    )
