"""Order-dependent operations that avoid sorting a large group in a single task.

Groups that fit in one task use a plain window. Larger groups are range-partitioned into roughly
equal ranges. Windows then run within each range, and one summary row per range carries state over
to the next.

Detecting large groups takes an extra scan, so the input should be materialized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from recordlens.operators.joins import join_lookup
from recordlens.operators.skew import dispatch_by_group_size
from recordlens.sources.scratch import checkpoint

_RANGE_ID = "_range"
_ROWS_PER_TASK = 100_000

Order = Sequence[Column | str]


def add_row_number(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a global 1-based row number in the given order, using one distributed sort."""
    id_cols = {
        _RANGE_ID: F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*order_by).withColumns(id_cols))
    # IDs are consecutive within a range, so one offset per range converts them to row numbers.
    range_stats = (
        sorted_df.groupBy(_RANGE_ID).agg(F.min(output_col), F.count("*")).collect()
    )
    offsets, preceding_rows = {}, 0
    for range_id, first_id, num_rows in sorted(range_stats):
        offsets[range_id] = preceding_rows + 1 - first_id
        preceding_rows += num_rows
    offset_array = F.lit(
        [offsets.get(range_id, 0) for range_id in range(max(offsets, default=0) + 1)]
    )
    return sorted_df.withColumn(
        output_col, F.col(output_col) + F.get(offset_array, _RANGE_ID)
    ).drop(_RANGE_ID)


def get_row_at_rank(
    df: DataFrame, order_by: Order, rank: int, rows_per_task: int = _ROWS_PER_TASK
) -> Row:
    """Return the row at a 1-based rank in the given order. Small ranks avoid a full sort."""
    if rank <= rows_per_task:
        return df.orderBy(*order_by).offset(rank - 1).first()
    return (
        add_row_number(df, order_by, "_place")
        .filter(F.col("_place") == rank)
        .drop("_place")
        .first()
    )


def add_running_total(
    df: DataFrame,
    group_col: str,
    order_by: Order,
    weight: Column | str,
    output_col: str,
    rows_per_task: int = _ROWS_PER_TASK,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group, including the current row."""

    def sum_over_window(subset: DataFrame, *extra_partition_cols: str) -> DataFrame:
        window = Window.partitionBy(group_col, *extra_partition_cols).orderBy(*order_by)
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return subset.withColumn(output_col, F.sum(weight).over(frame))

    def sum_by_range(large_groups: DataFrame) -> DataFrame:
        # Spark resamples range boundaries each time a plan is evaluated, and this one is used twice.
        partitioned = checkpoint(_partition_by_range(large_groups, group_col, order_by))
        # Only a range's first group can start in an earlier range, so at most one row per range.
        offsets = F.broadcast(_compute_range_offsets(partitioned, group_col, weight))
        totals = join_lookup(
            sum_over_window(partitioned, _RANGE_ID),
            offsets,
            [_RANGE_ID, group_col],
            nulls_match=True,
        )
        return totals.select(
            *df.columns,
            (F.col(output_col) + F.zeroifnull("_carried")).alias(output_col),
        )

    return dispatch_by_group_size(
        df, group_col, sum_over_window, sum_by_range, rows_per_task
    )


def count_changes(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    rows_per_task: int = _ROWS_PER_TASK,
) -> DataFrame:
    """Count the rows per group whose non-null value differs from the previous row's."""

    def count_over_window(small_groups: DataFrame) -> DataFrame:
        prev_value = F.lag(value_col).over(
            Window.partitionBy(group_col).orderBy(*order_by)
        )
        flagged = small_groups.withColumn("_changed", F.col(value_col) != prev_value)
        return flagged.groupBy(group_col).agg(F.count_if("_changed").alias(output_col))

    def count_by_range(large_groups: DataFrame) -> DataFrame:
        summaries = _summarize_range_changes(
            _partition_by_range(large_groups, group_col, order_by),
            group_col,
            order_by,
            value_col,
        )
        window = Window.partitionBy(group_col).orderBy(_RANGE_ID)
        boundaries = summaries.withColumn(
            "_changed", F.col("_first") != F.lag("_last").over(window)
        )
        return boundaries.groupBy(group_col).agg(
            (F.sum("_changes") + F.count_if("_changed")).alias(output_col)
        )

    projected = df.select(group_col, *order_by, value_col)
    return dispatch_by_group_size(
        projected, group_col, count_over_window, count_by_range, rows_per_task
    )


def _partition_by_range(df: DataFrame, group_col: str, order_by: Order) -> DataFrame:
    return df.repartitionByRange(group_col, *order_by).withColumn(
        _RANGE_ID, F.spark_partition_id()
    )


def _compute_range_offsets(
    partitioned: DataFrame, group_col: str, weight: Column | str
) -> DataFrame:
    """Return the total weight in preceding ranges, for each range that continues a group."""
    preceding_ranges = (
        Window.partitionBy(group_col)
        .orderBy(_RANGE_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned.groupBy(_RANGE_ID, group_col)
        .agg(F.sum(weight).alias("_carried"))
        .withColumn("_carried", F.sum("_carried").over(preceding_ranges))
        .filter(F.isnotnull("_carried"))
    )


def _summarize_range_changes(
    partitioned: DataFrame, group_col: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return the first value, last value and number of changes for each range and group."""
    window = Window.partitionBy(_RANGE_ID, group_col).orderBy(*order_by)
    prev_value = F.lag(value_col).over(window)
    next_value = F.lead(value_col).over(window)
    flagged = partitioned.withColumns(
        {
            "_changed": F.col(value_col) != prev_value,
            "_first": F.when(prev_value.isNull(), F.col(value_col)),
            "_last": F.when(next_value.isNull(), F.col(value_col)),
        }
    )
    return flagged.groupBy(_RANGE_ID, group_col).agg(
        F.count_if("_changed").alias("_changes"),
        F.max("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
