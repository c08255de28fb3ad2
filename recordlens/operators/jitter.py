"""Deterministic jitter for separating overlapping points.

The noise is derived from a hash of the row, so it is stable across runs, partitionings and task
retries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.functions.arrays import consecutive_pairs
from recordlens.operators.geocode import compute_bounding_box, filter_geocoded

COPIES = "_copies"

_BLOCK_SIZE = 50_000
_NO_NOISE = {"lon": 0.0, "lat": 0.0}


def number_duplicates(
    df: DataFrame, output_col: str, block_size: int = _BLOCK_SIZE
) -> DataFrame:
    """Add a 1-based index that distinguishes identical rows."""
    return expand_duplicates(count_duplicates(df), output_col, block_size)


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its number of occurrences in the ``COPIES`` column."""
    return df.groupBy(df.columns).agg(F.count("*").alias(COPIES))


def update_duplicate_counts(counts: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merge new rows into an existing ``count_duplicates`` result."""
    combined = counts.unionByName(new_rows.withColumn(COPIES, F.lit(1)))
    return combined.groupBy(new_rows.columns).agg(F.sum(COPIES).alias(COPIES))


def expand_duplicates(
    counts: DataFrame, output_col: str, block_size: int = _BLOCK_SIZE
) -> DataFrame:
    """Invert ``count_duplicates``, numbering the copies of each row from 1.

    Copies are generated in blocks. Blocks after a row's first are repartitioned, so that no single
    task has to generate all copies of a heavily duplicated row.
    """
    overflow_starts = F.sequence(F.lit(block_size + 1), COPIES, F.lit(block_size))
    overflow_blocks = (
        counts.filter(F.col(COPIES) > block_size)
        .withColumn("_start", F.explode(overflow_starts))
        .repartition(counts.sparkSession.sparkContext.defaultParallelism)
    )
    blocks = counts.withColumn("_start", F.lit(1)).unionByName(overflow_blocks)
    block_end = F.least(COPIES, F.col("_start") + (block_size - 1))
    return blocks.withColumn(
        output_col, F.explode(F.sequence("_start", block_end))
    ).drop(COPIES, "_start")


def compute_jitter_from_gaps(points: DataFrame, factor: float) -> dict[str, float]:
    """Return ``lon`` and ``lat`` jitter amounts of ``factor / 5`` times the smallest gap per axis.

    This jitter is far too small to move one point past another. The input is scanned twice and
    duplicates have no effect, so prefer a materialized table of distinct points.
    """
    bbox = compute_bounding_box(points).first()
    if not bbox.markers:
        return _NO_NOISE
    gaps = filter_geocoded(points).agg(
        _min_gap("lon", bbox.west, bbox.east), _min_gap("lat", bbox.south, bbox.north)
    )
    return {axis: factor / 5 * gap for axis, gap in gaps.first().asDict().items()}


def _min_gap(axis: str, min_value: float, max_value: float) -> Column:
    """Return an aggregate of the smallest gap between values rounded to 4 digits of their extent.

    Rounding limits the collected set to about 10,000 distinct values, regardless of row count.
    """
    extent = max_value - min_value or abs(min_value) or 1.0
    scale = 10.0 ** (3 - math.floor(math.log10(extent)))
    quantized = F.sort_array(F.collect_set(F.round(F.col(axis) * scale)))
    gap = F.array_min(
        F.transform(consecutive_pairs(quantized), lambda pair: pair["b"] - pair["a"])
    )
    single_value_gap = F.when(quantized[0] != 0, F.abs(quantized[0]) / 10)
    return F.coalesce(gap / scale, single_value_gap / scale, F.lit(extent / 10)).alias(
        axis
    )


def compute_jitter_from_extent(points: DataFrame, factor: float) -> dict[str, float]:
    """Return jitter amounts of ``factor`` times the bounding box diagonal.

    The ``lon`` amount is scaled by the cosine of the central latitude. This jitter is large enough
    to be visible on a map of the whole layer.
    """
    bbox = compute_bounding_box(points).first()
    if not bbox.markers:
        return _NO_NOISE
    amount = factor * math.hypot(bbox.east - bbox.west, bbox.north - bbox.south)
    return {
        "lon": amount * math.cos(math.radians((bbox.south + bbox.north) / 2)),
        "lat": amount,
    }


def add_noise(
    df: DataFrame,
    amounts: Mapping[str, float],
    seed: int,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Add uniform noise in ``[-amount, amount]`` to each column in ``amounts``.

    The noise is independent across columns and rows, including duplicate rows. Passing a unique
    ``key`` avoids the shuffles otherwise needed to number duplicates.
    """
    unique_rows = df if key else number_duplicates(df, "_copy")
    key = key or unique_rows.columns
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(F.lit(seed), *key, *map(F.isnull, key))
    jittered_cols = {
        column: F.col(column) + amount * (F.xxhash64(row_hash, F.lit(column)) / 2.0**63)
        for column, amount in amounts.items()
    }
    return unique_rows.withColumns(jittered_cols).drop("_copy")
