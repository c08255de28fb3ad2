"""Gaussian kernel density curves (Silverman, Density Estimation, 1986)."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.operators.joins import join_by_key
from recordlens.operators.summaries import describe, value_counts

GRID_POINTS = 512
MIN_DENSITY = 1e-12

# Kernel truncation radius in bandwidths. Beyond it a kernel is under 1e-31 of its peak: negligible.
_KERNEL_CUTOFF = 12


def estimate_kernel_density(
    df: DataFrame,
    group_col: str,
    value_col: str,
    span: tuple[float, float] | None = None,
    bins_per_bandwidth: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Estimate a density for each group with at least two finite values, on a shared uniform grid.

    The input is scanned once and aggregated to value counts. Each distinct value's kernel is then
    evaluated only at the grid points within the cutoff.

    Args:
        span: Minimum range the grid must cover. Values outside it are never dropped.
        bins_per_bandwidth: If set, values are first binned at this resolution, which bounds the
            number of kernels. With 32, the curves are within 1% of the exact result.
        weight: Column holding the frequency weight of each row.

    Returns:
        The ``group_col`` column, ``n``, ``i``, ``x``, ``bandwidth`` and ``density``.
    """
    counts = value_counts(df, group_col, value_col, weight)
    stats = describe(counts, group_col, {"q1": 0.25, "q3": 0.75}).filter(
        F.col("n") >= 2
    )
    curve_params = stats.select(
        group_col, "n", "least", _silverman_bandwidth().alias("bandwidth")
    )
    kernels = join_by_key(counts, curve_params, group_col, nulls_match=True)
    if bins_per_bandwidth:
        kernels = _apply_linear_binning(
            kernels, curve_params.columns, bins_per_bandwidth
        )

    grid_min, grid_max = _compute_grid_bounds(counts, group_col, span)
    x = grid_min + F.col("i") * (grid_max - grid_min) / (GRID_POINTS - 1)
    z = (x - F.col("value")) / F.col("bandwidth")
    kernel_sum = F.sum(F.col("copies") * F.exp(-z * z / 2))
    # A recomputed task may round the bandwidth differently, so it is not safe as a grouping key.
    bandwidth = F.max("bandwidth")
    density = kernel_sum / (F.col("n") * bandwidth * math.sqrt(2 * math.pi))
    exploded = kernels.withColumn(
        "i", F.explode(_grid_indices_in_range(grid_min, grid_max))
    )
    return exploded.groupBy(group_col, "n", "i").agg(
        x.alias("x"),
        bandwidth.alias("bandwidth"),
        F.when(density >= MIN_DENSITY, density).otherwise(0.0).alias("density"),
    )


def _silverman_bandwidth() -> Column:
    """Return Silverman's rule-of-thumb bandwidth, with fallbacks for zero IQR or zero variance."""
    scale_estimates = (
        F.least("sd", (F.col("q3") - F.col("q1")) / 1.34),
        F.col("sd"),
        F.abs("least"),
    )
    scale = F.coalesce(*[F.when(s > 0, s) for s in scale_estimates], F.lit(1.0))
    return 0.9 * scale * F.col("n") ** -0.2


def _compute_grid_bounds(
    counts: DataFrame, group_col: str, span: tuple[float, float] | None
) -> tuple[float, float]:
    """Return the bounds of the shared grid, covering ``span`` and the values of all curves."""
    min_max_aggs = F.min("value").alias("least"), F.max("value").alias("greatest")
    group_stats = (
        counts.groupBy(group_col)
        .agg(F.sum("copies").alias("n"), *min_max_aggs)
        .filter(F.col("n") >= 2)
    )
    data_bounds = group_stats.agg(F.min("least"), F.max("greatest")).first()
    bounds = [
        float(bound) for bound in (*data_bounds, *(span or ())) if bound is not None
    ]
    return min(bounds, default=0.0), max(bounds, default=0.0)


def _grid_indices_in_range(grid_min: float, grid_max: float) -> Column:
    """Return the indices of the grid points that a kernel contributes to.

    Kernels at a curve's minimum cover the whole grid, so the curve has a row for every grid point.
    """
    all_indices = F.sequence(F.lit(0), F.lit(GRID_POINTS - 1))
    if grid_min == grid_max:
        return all_indices

    def index_at_offset(num_bandwidths: int) -> Column:
        offset = F.col("value") + num_bandwidths * F.col("bandwidth") - grid_min
        position = offset / (grid_max - grid_min) * (GRID_POINTS - 1)
        return F.rint(
            F.least(F.greatest(position, F.lit(0)), F.lit(GRID_POINTS - 1))
        ).cast("int")

    is_at_minimum = F.col("value") <= F.col("least") + F.col("bandwidth") / GRID_POINTS
    nearby_indices = F.sequence(
        index_at_offset(-_KERNEL_CUTOFF), index_at_offset(_KERNEL_CUTOFF)
    )
    return F.when(is_at_minimum, all_indices).otherwise(nearby_indices)


def _apply_linear_binning(
    kernels: DataFrame, curve_columns: list[str], bins_per_bandwidth: int
) -> DataFrame:
    """Split each value's count between the two nearest bins, preserving the mean."""
    bin_width = F.col("bandwidth") / bins_per_bandwidth
    position = F.col("value") / bin_width
    lower_bin = F.rint(position - 0.5)
    bin_weights = F.array(
        F.struct(lower_bin.alias("bin"), (1 - (position - lower_bin)).alias("share")),
        F.struct((lower_bin + 1).alias("bin"), (position - lower_bin).alias("share")),
    )
    return (
        kernels.select("*", F.inline(bin_weights))
        .groupBy(*curve_columns, "bin")
        .agg(F.sum(F.col("copies") * F.col("share")).alias("copies"))
        .withColumn("value", F.col("bin") * bin_width)
    )
