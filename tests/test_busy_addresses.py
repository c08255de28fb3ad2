"""Test skew-aware geocoding joins, which avoid shuffling rows whose address is a hot key."""

import pytest
from pyspark.sql import functions as F

from recordlens.operators import geocode
from recordlens.sources.scratch import checkpoint
from tests.support import assert_same_rows, frame

ADDRESSES = (
    ["a"] * 300
    + [" A"] * 100
    + [None] * 200
    + ["lost"] * 150
    + ["b"] * 100
    + ["c", "d"]
)
POSITIONS = {"A": (1.0, 2.0), "B": (3.0, 4.0), "C": (5.0, 6.0)}


def find_shuffled_addresses(spark):
    """Geocode all rows, check the coordinates, and return the addresses that changed partition."""
    addresses_df = checkpoint(
        frame(spark, "id long, address string", enumerate(ADDRESSES)).repartition(4)
    )
    lookup_rows = [(key, *position) for key, position in POSITIONS.items()]
    lookup_df = frame(spark, "address_key string, lon double, lat double", lookup_rows)
    geocoded_counts_df = checkpoint(
        geocode.geocode_address_counts(
            geocode.count_addresses(addresses_df, "address"), lookup_df
        )
    )
    input_df = addresses_df.withColumn("task", F.spark_partition_id())
    geocoded_df = geocode.geocode_with_skew_handling(
        input_df, "address", geocoded_counts_df
    )
    assert_same_rows(
        geocoded_df.drop("task"),
        [
            (
                row_id,
                address,
                *POSITIONS.get(str(address).strip().upper(), (None, None)),
            )
            for row_id, address in enumerate(ADDRESSES)
        ],
    )
    rows = geocoded_df.withColumn("later", F.spark_partition_id()).collect()
    return {row.address for row in rows if row.task != row.later}


@pytest.mark.usefixtures("as_if_large")
def test_shuffles_only_rows_with_rare_addresses(spark):
    assert find_shuffled_addresses(spark) <= {"c", "d"}


@pytest.mark.usefixtures("as_if_large")
def test_hot_keys_over_limit_fall_back_to_shuffle_join(spark, monkeypatch):
    monkeypatch.setattr(geocode, "_MOST_BUSY_ADDRESSES", 2)
    assert find_shuffled_addresses(spark) - {"c", "d"} == {"lost", "b"}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("keys", "scans"),
    [([], 1), (["A", "B", "C", "D"], 1), (["A", "B", "C", "D", "LOST"], 2)],
)
def test_scans_input_once_unless_matched_addresses_outnumber_hot_keys(
    spark, capsys, keys, scans
):
    addresses_df = checkpoint(
        frame(spark, "id long, address string", [(1, address) for address in ADDRESSES])
    )
    lookup_rows = [(key, 1.0, 2.0) for key in [*keys, None]]
    lookup_df = frame(spark, "address_key string, lon double, lat double", lookup_rows)
    geocoded_counts_df = checkpoint(
        geocode.geocode_address_counts(
            geocode.count_addresses(addresses_df, "address"), lookup_df
        )
    )
    geocoded_df = geocode.geocode_with_skew_handling(
        addresses_df, "address", geocoded_counts_df
    )
    geocoded_df.explain("formatted")
    assert (
        capsys.readouterr().out.count("ReadSchema: struct<id:bigint,address:string>")
        == scans
    )

    def expected_coordinates(address):
        return (
            (1.0, 2.0) if address and address.strip().upper() in keys else (None, None)
        )

    assert_same_rows(
        geocoded_df,
        [(1, address, *expected_coordinates(address)) for address in ADDRESSES],
    )
