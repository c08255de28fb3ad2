"""Counts, modes and exact order statistics."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordlens.operators.joins import join_lookup
from recordlens.operators.ordering import add_row_number, add_running_total
from recordlens.operators.sizes import estimate_size_bytes
from recordlens.sources.scratch import checkpoint

# Approximate storage size of one distinct double in a materialized table.
_BYTES_PER_VALUE = 8


def row_count(weight: str | None = None) -> Column:
    """Return an aggregate that counts rows, or sums their ``weight`` if one is given."""
    return F.zeroifnull(F.sum(weight)) if weight else F.count("*")


def build_frequency_table(
    df: DataFrame, column: str, weight: str | None = None
) -> DataFrame:
    """Return each value with its count ``n`` and its bar chart ``position``, nulls last."""
    counts = df.groupBy(column).agg(row_count(weight).alias("n"))
    return add_row_number(counts, [F.asc_nulls_last(column)], "position")


def top_label(label_col: str, count_col: str) -> Column:
    """Return an aggregate for the non-null label with the highest count (smallest on ties)."""
    return F.min_by(
        label_col,
        F.when(F.isnotnull(label_col), F.struct(F.negative(count_col), label_col)),
    )


def get_top_labels(
    counts: DataFrame, group_cols: Sequence[str], label_col: str, count_col: str = "n"
) -> DataFrame:
    """Return the most frequent label in each group, with its count."""
    return counts.groupBy(*group_cols).agg(
        top_label(label_col, count_col).alias(label_col),
        F.max(count_col).alias(count_col),
    )


def min_max_scale(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with ``column`` scaled to [0, 1], or 0.5 if all values are equal."""
    bounds = F.struct(F.min(column).alias("least"), F.max(column).alias("greatest"))
    min_value = F.col("_limits.least")
    max_value = F.col("_limits.greatest")
    scaled = F.coalesce(
        F.try_divide(F.col(column) - min_value, max_value - min_value), F.lit(0.5)
    )
    with_bounds = df.withColumn("_limits", df.agg(bounds).scalar())
    return with_bounds.withColumn(output_col, F.when(F.isnotnull(column), scaled)).drop(
        "_limits"
    )


def value_counts(
    df: DataFrame, group_col: str, value_col: str, weight: str | None = None
) -> DataFrame:
    """Return each distinct finite ``value`` per group, with its count in ``copies``."""
    numeric_value = F.col(value_col).cast("double")
    finite_df = df.filter(F.abs(numeric_value) < math.inf)
    counts = finite_df.groupBy(group_col, numeric_value.alias("value")).agg(
        row_count(weight).alias("copies")
    )
    return checkpoint(counts)


def describe(
    counts: DataFrame,
    group_col: str,
    quantiles: Mapping[str, float],
    values_per_task: int = 1_000_000,
) -> DataFrame:
    """Compute n, mean, least, greatest, sd and named exact quantiles per ``value_counts`` group.

    Quantiles are linearly interpolated between adjacent ranks. With more than ``values_per_task``
    distinct values, ranks are computed without moving a whole group into a single task.
    """
    aggregates = {
        "n": F.sum("copies"),
        "total": F.sum(F.col("value") * F.col("copies")),
        "least": F.min("value"),
        "greatest": F.max("value"),
    }
    if estimate_size_bytes(counts) <= _BYTES_PER_VALUE * values_per_task:
        group_window = Window.partitionBy(group_col)
        ranked = counts.withColumn(
            "rank", F.sum("copies").over(group_window.orderBy("value"))
        )
        ranked = ranked.withColumns(
            {name: agg.over(group_window) for name, agg in aggregates.items()}
        )
    else:
        group_stats = counts.groupBy(group_col).agg(
            *[agg.alias(name) for name, agg in aggregates.items()]
        )
        ranked = add_running_total(
            counts, group_col, ["value"], "copies", "rank", values_per_task
        )
        ranked = join_lookup(ranked, group_stats, group_col, nulls_match=True)

    mean = F.col("total") / F.col("n")
    variance = F.try_divide(
        F.sum(F.col("copies") * (F.col("value") - mean) ** 2), F.col("n") - 1
    )
    sd = F.when(F.col("least") < F.col("greatest"), F.sqrt(variance)).otherwise(0.0)
    return ranked.groupBy(group_col, "n", "least", "greatest").agg(
        F.max(mean).alias("mean"),
        sd.alias("sd"),
        *[
            _quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ],
    )


def _quantile(probability: float) -> Column:
    """Return a quantile aggregate over distinct values with cumulative count ``rank`` of ``n``."""
    position = probability * (F.col("n") - 1)
    lower, upper = (
        F.min(F.when(F.col("rank") > index, F.col("value")))
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (position - F.floor(position)) * (upper - lower)


def compute_medians(
    df: DataFrame, group_col: str, value_col: str, weight: str | None = None
) -> DataFrame:
    """Compute the count ``n``, exact ``median`` and ``mean`` of each group's finite values."""
    stats = describe(
        value_counts(df, group_col, value_col, weight), group_col, {"median": 0.5}
    )
    return stats.select(group_col, "n", "median", "mean")
