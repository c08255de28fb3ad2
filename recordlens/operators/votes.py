"""Impute missing values with the weighted mode of similar rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordlens.operators.joins import join_lookup, join_by_key
from recordlens.operators.skew import dispatch_by_group_size
from recordlens.operators.summaries import top_label, get_top_labels

_ROWS_PER_TASK = 100_000


def impute_by_weighted_mode(
    rows: DataFrame,
    key: str,
    weight: str,
    columns: list[str],
    contexts: Sequence[list[str]],
) -> DataFrame:
    """Fill nulls in the string ``columns`` of a materialized DataFrame with a unique ``key``.

    Each context is a list of grouping columns. A null gets the value with the highest total weight
    in its group, using the first context that has a non-null value. Ties go to the smallest value.

    Rows are partitioned by a hash of the columns common to all contexts (``_district``), so no
    group spans partitions. A partition that fits in a task is shuffled once for all its windows. In
    larger ones, weights are aggregated before joining, so a group can have any number of rows.
    """
    shared_cols = [
        column for column in contexts[0] if all(column in other for other in contexts)
    ]
    with_partition_key = rows.withColumn("_district", F.hash(F.lit(0), *shared_cols))
    impute_small = partial(
        _impute_with_windows, weight=weight, columns=columns, contexts=contexts
    )
    impute_large = partial(
        _impute_with_joins, key=key, weight=weight, columns=columns, contexts=contexts
    )
    imputed = dispatch_by_group_size(
        with_partition_key, "_district", impute_small, impute_large, _ROWS_PER_TASK
    )
    return imputed.select(key, *rows.drop(key).columns)


def _impute_with_windows(
    rows: DataFrame, weight: str, columns: list[str], contexts: Sequence[list[str]]
) -> DataFrame:
    with_modes = rows.repartition("_district")
    mode_cols = {column: [] for column in columns}
    for priority, context in enumerate(contexts):
        for column in columns:
            group_cols = ["_district", *context]
            mode_col = f"_{column}_{priority}"
            total_weight = F.sum(weight).over(Window.partitionBy(*group_cols, column))
            mode = top_label(column, "_votes").over(Window.partitionBy(*group_cols))
            with_modes = with_modes.withColumn("_votes", total_weight).withColumn(
                mode_col, mode
            )
            mode_cols[column].append(mode_col)
    return with_modes.withColumns(
        {c: F.coalesce(c, *mode_cols[c]) for c in columns}
    ).select(rows.columns)


def _impute_with_joins(
    rows: DataFrame,
    key: str,
    weight: str,
    columns: list[str],
    contexts: Sequence[list[str]],
) -> DataFrame:
    value_structs = [
        F.struct(
            F.lit(priority).alias("turn"),
            F.lit(column).alias("field"),
            F.to_json(F.struct(*context)).alias("context"),
            F.col(column).alias("value"),
        )
        for priority, context in enumerate(contexts)
        for column in columns
    ]
    unpivoted = rows.select(key, weight, F.inline(F.array(*value_structs)))
    group_cols = ["turn", "field", "context"]
    field = F.col("field")
    value_weights = (
        unpivoted.dropna().groupBy(*group_cols, "value").agg(F.sum(weight).alias("n"))
    )
    missing = unpivoted.filter(F.isnull("value")).select(key, *group_cols)
    fill_values = [
        F.min_by("value", F.when(field == c, F.col("turn"))).alias(c) for c in columns
    ]
    candidates = join_by_key(
        missing, get_top_labels(value_weights, group_cols, "value"), group_cols
    )
    joined = join_lookup(
        rows, candidates.groupBy(key).agg(F.struct(*fill_values).alias("_chosen")), key
    )
    return joined.withColumns({c: F.coalesce(c, f"_chosen.{c}") for c in columns}).drop(
        "_chosen"
    )
