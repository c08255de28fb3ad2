"""Business listings for one town, combined from its yearly directory and its ads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.functions.places import text_key
from recordlens.functions.text import concat_with_default
from recordlens.operators.cleaning import exclude_values
from recordlens.settings import Study

LISTING_COLUMNS = ["name", "job_title", "street_address", "year", "source_name"]


def directory_entries(listings: DataFrame, study: Study) -> DataFrame:
    """Return directory rows with full street addresses and the directory title as their source."""
    return listings.withColumns(
        {
            "street_address": concat_with_default("street_address", "city", "state"),
            "source_name": F.lit(study.directory_title),
        }
    ).select(LISTING_COLUMNS)


def combine_listings(ads: DataFrame, listings: DataFrame, study: Study) -> DataFrame:
    """Union the directory with its town's ads that have an address. Duplicates are kept."""
    town_ads = ads.filter(
        (F.col("city") == study.directory_town) & F.isnotnull("address")
    )
    ad_listings = town_ads.withColumn(
        "street_address", concat_with_default("address", "city", "state")
    )
    from_ads = ad_listings.select(*LISTING_COLUMNS, F.lit(True).alias("is_ad"))
    from_directory = directory_entries(listings, study).withColumn(
        "is_ad", F.lit(False)
    )
    return from_ads.unionByName(from_directory)


def filter_mapped_listings(listings: DataFrame, study: Study) -> DataFrame:
    """Keep the listings shown on the street map: those whose name is non-null and not excluded."""
    return exclude_values(listings, "name", study.excluded_from_street_map)


def find_cross_source_listings(combined: DataFrame) -> DataFrame:
    """Find the (name, address, year) keys that ``combine_listings`` returns from both sources."""
    match_keys = [
        text_key("name").alias("name_key"),
        text_key("street_address").alias("address_key"),
    ]
    is_ad = F.col("is_ad")
    return (
        combined.dropna(subset=["name", "year"])
        .groupBy(*match_keys, "year")
        .agg(
            F.count_if(is_ad).alias("from_ads"),
            F.count_if(~is_ad).alias("from_listings"),
        )
        .filter(F.least("from_ads", "from_listings") > 0)
    )
