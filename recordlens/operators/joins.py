"""Equi-joins that handle skewed join keys.

Spark broadcasts a side if it is small enough. ``salted_enrich`` and ``salted_join`` salt hot keys
to spread them across many tasks, and every other join is structured so that adaptive query
execution (AQE) can split skewed partitions. Detecting hot keys takes an extra pass, so use the
salted joins for rows read directly from a table, and ``join_lookup`` and ``join_by_key`` for
aggregated rows.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.operators.bloom import BloomFilter
from recordlens.operators.sizes import fits_broadcast, get_shuffle_partitions
from recordlens.operators.skew import (
    estimate_key_counts,
    find_hot_keys,
    select_top_keys,
    salt_bucket_count,
    add_salt_bucket_counts,
)


def join_by_key(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join on identically named keys, using a plan that lets AQE split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on their partitioning. Joining to a table aggregated by the same key violates
    that, so the key's hash is added as an extra join column to give the join its own partitioning.

    An inner join can be split on both sides, a left join only on the left.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"Join keys differ in type between the two sides: {mismatched_keys}"
        )

    helper_cols = {"_hash": F.xxhash64(*keys)}
    if nulls_match:
        helper_cols["_key"] = F.struct(*keys)
    left = left.withColumns(helper_cols)
    right = right.withColumns(helper_cols)
    if nulls_match:
        return left.join(right.drop(*keys), list(helper_cols), how).drop(*helper_cols)
    return left.join(right, [*helper_cols, *keys], how).drop(*helper_cols)


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    nulls_match: bool = False,
) -> DataFrame:
    """Left join a lookup table that has one row per key. Unmatched rows get nulls."""
    return join_by_key(rows, table, keys, "left", nulls_match)


def mark_possible_matches(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Flag the rows whose keys may exist in a materialized table, without shuffling the rows.

    There are no false negatives, and the false positive rate is about 0.1%; see ``BloomFilter``.
    """
    return BloomFilter.of(table, keys).mark(rows, keys, output_col)


def salted_enrich(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *,
    counts: DataFrame | None = None,
    spread_by: Sequence[str] | None = None,
    rows_per_part: int = 10_000,
) -> DataFrame:
    """Left join a lookup table like ``join_lookup``, salting hot keys unless it can be broadcast.

    Args:
        counts: Row counts per key, if they are already known or can be estimated more cheaply
            than by scanning ``rows``.
        spread_by: Columns hashed to compute the salt, which should vary within a key. Defaults to
            all columns.
    """
    if fits_broadcast(table):
        return join_lookup(rows, table, key)
    hot_keys = find_hot_keys(_get_or_estimate_counts(rows, key, counts), rows_per_part)
    if hot_keys is None:
        return join_lookup(rows, table, key)
    salted_rows = _assign_salt(
        add_salt_bucket_counts(rows, key, hot_keys), "_parts", spread_by or rows.columns
    )
    replicated_lookup = _replicate_for_salts(
        add_salt_bucket_counts(table, key, hot_keys), "_parts"
    )
    return join_lookup(salted_rows, replicated_lookup, [key, "_parts"]).drop("_parts")


def bucketed_enrich(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *,
    counts: DataFrame | None = None,
    rows_per_part: int = 10_000,
) -> DataFrame:
    """Left join a lookup table that is bucketed by a string key, without shuffling that table.

    Salting would defeat the bucketing, so the few hot keys are resolved by a separate broadcast
    join. Their rows, and rows with a null key, are spread across arbitrary buckets and ignore the
    result of the bucketed join.
    """
    hot_keys = (
        None
        if fits_broadcast(table)
        else find_hot_keys(_get_or_estimate_counts(rows, key, counts), rows_per_part)
    )
    if hot_keys is None:
        return rows.join(table, key, "left")
    value_cols = table.drop(key).columns
    lookup = table.select(
        F.col(key).alias("_asked"), F.struct(*value_cols).alias("_answer")
    )
    hot_lookup = lookup.join(
        hot_keys, F.col("_asked") == F.col("_hot_key"), "left_semi"
    )
    with_hot_values = add_salt_bucket_counts(rows, key, hot_keys).join(
        F.broadcast(hot_lookup.toDF(key, "_known")), key, "left"
    )

    is_hot = F.col("_parts") > 1
    dummy_key = F.hash(F.spark_partition_id(), *rows.columns).cast("string")
    rekeyed = with_hot_values.withColumn(
        "_asked", F.when(is_hot, dummy_key).otherwise(F.col(key))
    )
    lookup_values = F.when(is_hot, F.col("_known")).otherwise(F.col("_answer"))
    joined = rekeyed.join(lookup, "_asked", "left")
    return joined.select(
        key, *rows.drop(key).columns, *[lookup_values[c].alias(c) for c in value_cols]
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: Literal["inner", "left"] = "inner",
    *,
    left_counts: DataFrame | None = None,
    right_counts: DataFrame | None = None,
    rows_per_part: int = 250,
) -> DataFrame:
    """Perform a many-to-many join, salting keys that are hot on either or both sides.

    A key's skew is measured by its output row count, which can be very large even if both inputs
    are small. Each side's rows for a hot key are split into salt buckets, and every pair of buckets
    gets its own join key.

    The counts are as in ``salted_enrich``. For a left join, ``right_counts`` must not contain keys
    that are missing from the right side.
    """
    right = right.filter(F.isnotnull(key))
    key_counts = (
        _get_or_estimate_counts(left, key, left_counts)
        .toDF("_hot_key", "lefts")
        .join(
            _get_or_estimate_counts(right, key, right_counts)
            .toDF("_hot_key", "rights")
            .dropna(),
            "_hot_key",
            "full",
        )
    )
    output_rows = F.coalesce("lefts", F.lit(1)) * F.coalesce("rights", F.lit(1))
    # With a broadcast join and low fan-out, the left rows are already distributed evenly enough.
    needs_shuffle = (F.col("rights") > rows_per_part) | F.lit(not fits_broadcast(right))
    bucket_counts = key_counts.filter(
        (output_rows > rows_per_part**2) & needs_shuffle
    ).select(
        "_hot_key",
        salt_bucket_count("lefts", rows_per_part).alias("_lefts"),
        salt_bucket_count("rights", rows_per_part).alias("_rights"),
    )
    hot_keys = select_top_keys(
        bucket_counts, F.col("_lefts").cast("long") * F.col("_rights")
    )
    if hot_keys is None:
        return join_by_key(left, right, key, how)

    # A key that is hot on the right always has matches, so a replicated left row that joins to an
    # empty salt bucket must not be emitted as unmatched.
    salted_left = add_salt_bucket_counts(left, key, hot_keys).withColumn(
        "_is_copy", F.col("_rights") > 1
    )
    salted_right = add_salt_bucket_counts(right, key, hot_keys).withColumn(
        "_matched", F.lit(True)
    )
    salted_left = _replicate_for_salts(
        _assign_salt(salted_left, "_lefts", left.columns), "_rights"
    )
    salted_right = _replicate_for_salts(
        _assign_salt(salted_right, "_rights", right.columns), "_lefts"
    )
    # An explicit partition count stops AQE from coalescing partitions based on their input size.
    join_keys = [key, "_lefts", "_rights"]
    num_partitions = get_shuffle_partitions(left)
    salted_left, salted_right = (
        side.repartition(num_partitions, *join_keys)
        for side in (salted_left, salted_right)
    )
    joined = salted_left.join(salted_right, join_keys, how).filter(
        F.col("_matched") | ~F.col("_is_copy")
    )
    return joined.drop("_lefts", "_rights", "_matched", "_is_copy")


def _get_or_estimate_counts(
    rows: DataFrame, key: str, known_counts: DataFrame | None
) -> DataFrame:
    return estimate_key_counts(rows, key) if known_counts is None else known_counts


def _assign_salt(rows: DataFrame, salt_col: str, spread_by: Sequence[str]) -> DataFrame:
    """Replace the bucket count in ``salt_col`` with a single salt value for each row."""
    # The input partition ID spreads even identical rows, and is stable across task retries.
    row_hash = F.hash(F.spark_partition_id(), *spread_by)
    return rows.withColumn(
        salt_col, F.when(F.col(salt_col) > 1, F.pmod(row_hash, salt_col)).otherwise(0)
    )


def _replicate_for_salts(rows: DataFrame, salt_col: str) -> DataFrame:
    """Explode the bucket count in ``salt_col`` into one row per salt value."""
    return rows.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), F.col(salt_col) - 1))
    )


def suffix_shared_columns(
    left: DataFrame,
    right: DataFrame,
    key: str,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> tuple[DataFrame, DataFrame]:
    """Add suffixes to the columns present in both DataFrames, except the join key."""
    shared_cols = set(left.columns) & set(right.columns) - {key}
    return (
        left.withColumnsRenamed({name: name + suffixes[0] for name in shared_cols}),
        right.withColumnsRenamed({name: name + suffixes[1] for name in shared_cols}),
    )
