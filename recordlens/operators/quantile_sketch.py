"""A mergeable quantile sketch for weighted values, with a guaranteed error bound.

A sketch is a single row: a few thousand sorted ``points`` (value and weight pairs) and an ``error``
that bounds how far the cumulative weight at any threshold can differ from the exact one. Each task
sketches its own input, so only sketches are shuffled. Sketches can be persisted and merged later,
across groups or with sketches of new rows. The bound is deterministic: it holds for any input in
any order.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordlens.operators.task_helpers import sketch_batches, thin_sketches
from recordlens.sources.scratch import checkpoint

_SKETCH_SCHEMA = "n long, error long, points array<struct<value: double, weight: long>>"
_MERGE_FAN_IN = 64


def build_sketches(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight: str | None,
    rank_error: float,
) -> DataFrame:
    """Build one sketch per group from the finite values with a positive integer ``weight``.

    Returns:
        The group columns, the exact total weight ``n``, the ``points``, and the ``error``, which is
        at most ``rank_error * n``.
    """
    if not 0 < rank_error < 1:
        raise ValueError(f"rank_error must lie between 0 and 1, not {rank_error}")
    weighted_values = df.select(
        *group_cols,
        F.col(value_col).cast("double").alias("_value"),
        (F.col(weight) if weight else F.lit(1)).cast("long").alias("_weight"),
    )
    schema = f"{df.select(*group_cols).schema.toNullable().toDDL()}, {_SKETCH_SCHEMA}"
    partial_sketches = weighted_values.mapInArrow(
        partial(sketch_batches, rank_error=rank_error), schema
    )
    return merge_sketches(partial_sketches, group_cols, rank_error)


def merge_sketches(
    sketches: DataFrame,
    group_cols: Sequence[str],
    rank_error: float,
    at_once: int = _MERGE_FAN_IN,
) -> DataFrame:
    """Merge sketches into one per group, staying within the ``rank_error`` they were built with.

    Uses tree aggregation, so a task holds only about ``at_once`` sketches at a time.
    """
    compress = partial(thin_sketches, rank_error=rank_error)
    while True:
        sketches = checkpoint(sketches.withColumn("_lot", F.rand(0)))
        max_group_size = (
            sketches.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 1
        )
        num_buckets = -(-max_group_size // at_once)
        merged = sketches.groupBy(
            *group_cols, F.floor(F.col("_lot") * num_buckets).alias("_lot")
        ).agg(
            F.sum("n").alias("n"),
            F.sum("error").alias("error"),
            F.flatten(F.collect_list("points")).alias("points"),
        )
        sketches = merged.mapInArrow(compress, merged.schema.toNullable())
        if num_buckets == 1:
            return sketches.drop("_lot")


def query_sketch_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``n`` and the named quantiles per group. Quantiles are always observed values."""
    rank = F.sum("weight").over(Window.partitionBy(*group_cols).orderBy("value"))
    ranked = sketches.select(*group_cols, "n", F.inline("points")).withColumn(
        "rank", rank
    )
    return ranked.groupBy(*group_cols, "n").agg(
        *[
            F.min(
                F.when(F.col("rank") >= probability * F.col("n"), F.col("value"))
            ).alias(name)
            for name, probability in quantiles.items()
        ]
    )
