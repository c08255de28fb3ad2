"""Detect skewed (hot) keys, which have too many rows for a single task.

Hot key detection only affects load balancing, never results, so estimates are sufficient.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.operators.sizes import get_shuffle_partitions

# Beyond this many hot keys per partition, any other key is a small fraction of a partition's load.
_HOT_KEYS_PER_PARTITION = 32
_MAX_SALT_BUCKETS = 100_000
_SAMPLE_FRACTION = 0.01
_SAMPLED_ROWS_PER_KEY = 100


def estimate_key_counts(df: DataFrame, key: Column | str) -> DataFrame:
    """Estimate the row counts of frequent keys, including null, from a sample."""
    sample = df.select(key).toDF("key").sample(fraction=_SAMPLE_FRACTION, seed=0)
    return sample.groupBy("key").agg(F.count("*") / _SAMPLE_FRACTION)


def find_frequent_keys(df: DataFrame, key: str) -> DataFrame:
    """Find the keys of a materialized DataFrame that each fill at least half a shuffle partition.

    The result has at most two keys per partition, so it is safe to broadcast.
    """
    max_keys = 2 * get_shuffle_partitions(df)
    total_rows = df.count()
    fraction = min(1.0, _SAMPLED_ROWS_PER_KEY * max_keys / max(total_rows, 1))
    counts = df.select(key).sample(fraction=fraction, seed=0).groupBy(key).count()
    return (
        counts.filter(F.col("count") > max(1.0, fraction * total_rows / max_keys))
        .select(key)
        .limit(max_keys)
    )


def select_top_keys(keys: DataFrame, load_col: Column | str) -> DataFrame | None:
    """Return the keys with the highest load as a broadcast DataFrame, or None if there are none.

    The result size is bounded by the shuffle partition count and does not grow with the data.
    """
    max_keys = _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(keys)
    top_keys = keys.orderBy(F.desc(load_col)).limit(max_keys).toArrow()
    return (
        F.broadcast(keys.sparkSession.createDataFrame(top_keys, keys.schema))
        if top_keys
        else None
    )


def salt_bucket_count(count_col: Column | str, rows_per_bucket: int) -> Column:
    """Return the number of salt buckets needed for a row count. A null count gets one bucket."""
    num_buckets = F.ceil(F.coalesce(count_col, F.lit(1)) / rows_per_bucket)
    return F.least(num_buckets, F.lit(_MAX_SALT_BUCKETS)).cast("int")


def find_hot_keys(key_counts: DataFrame, rows_per_bucket: int) -> DataFrame | None:
    """Return the top keys that need multiple salt buckets, with the bucket count in ``_parts``."""
    oversized_keys = key_counts.toDF("_hot_key", "rows").filter(
        F.col("rows") > rows_per_bucket
    )
    num_buckets = salt_bucket_count("rows", rows_per_bucket).alias("_parts")
    return select_top_keys(oversized_keys.select("_hot_key", num_buckets), "_parts")


def add_salt_bucket_counts(df: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    """Add the salt bucket counts from ``hot_keys``, defaulting to one for all other keys."""
    joined = df.join(hot_keys, F.col(key).eqNullSafe(F.col("_hot_key")), "left").drop(
        "_hot_key"
    )
    return joined.fillna(1, subset=hot_keys.drop("_hot_key").columns)


def dispatch_by_group_size(
    df: DataFrame,
    group_col: str,
    transform_small: Callable[[DataFrame], DataFrame],
    transform_large: Callable[[DataFrame], DataFrame],
    rows_per_task: int,
) -> DataFrame:
    """Apply a cheap transform to groups that fit in a task, and a scalable equivalent to others."""
    hot_keys = find_hot_keys(estimate_key_counts(df, group_col), rows_per_task)
    if hot_keys is None:
        return transform_small(df)
    with_buckets = add_salt_bucket_counts(df, group_col, hot_keys)
    small_df, large_df = (
        with_buckets.filter(condition).drop("_parts")
        for condition in ("_parts = 1", "_parts > 1")
    )
    return transform_small(small_df).unionByName(transform_large(large_df))
