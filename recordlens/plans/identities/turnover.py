"""Track name turnover and address changes between consecutive directory editions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.functions.places import text_key
from recordlens.operators.joins import join_by_key
from recordlens.operators.ordering import add_row_number
from recordlens.sources.scratch import checkpoint

_ADDRESS_COLUMNS = ["street_address", "city", "state"]


def compute_edition_changes(listings: DataFrame) -> DataFrame:
    """Count each ``year``'s ``names`` by status relative to earlier editions, plus those ``gone``.

    Each entry is emitted twice: as current in its own edition and as previous in the next. A name
    can then be compared across editions by aggregation, avoiding a self-join of its addresses.
    """
    address = F.when(
        F.concat(*_ADDRESS_COLUMNS).isNotNull(),
        F.array(*map(text_key, _ADDRESS_COLUMNS)),
    )
    valid_listings = listings.dropna(subset=["name", "year"])
    entries = checkpoint(
        valid_listings.select(
            "year", text_key("name").alias("name"), address.alias("address")
        ).distinct()
    )
    editions = add_row_number(entries.select("year").distinct(), ["year"], "edition")

    in_current = F.col("now")
    in_previous = F.col("then")
    has_address = F.isnotnull("address")
    name_flags = (
        join_by_key(entries, editions, "year")
        .withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy((F.col("edition") + F.col("age")).alias("edition"), "name", "address")
        .agg((F.min("age") == 0).alias("now"), (F.max("age") == 1).alias("then"))
        .groupBy("edition", "name")
        .agg(
            F.max(in_current).alias("now"),
            F.max(in_previous).alias("then"),
            (
                F.max(in_current & has_address)
                & F.max(in_previous & has_address)
                & ~F.max(in_current & in_previous & has_address)
            ).alias("has_moved"),
        )
    )
    changes = name_flags.groupBy("edition").agg(
        F.count_if(in_current).alias("names"),
        F.count_if(in_current & ~in_previous).alias("arrived"),
        F.count_if("has_moved").alias("moved"),
        F.count_if(in_current & in_previous & ~F.col("has_moved")).alias("stayed"),
        F.count_if(~in_current).alias("gone"),
    )
    first_seen_counts = (
        entries.groupBy("name").agg(F.min("year").alias("year")).groupBy("year").count()
    )
    entered = F.zeroifnull("count")
    return (
        editions.join(changes, "edition")
        .join(first_seen_counts, "year", "left")
        .withColumns({"entered": entered, "returned": F.col("arrived") - entered})
        .select("year", "names", "entered", "returned", "moved", "stayed", "gone")
    )
