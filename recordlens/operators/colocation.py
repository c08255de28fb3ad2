"""Run multiple joins and aggregations with a single shuffle by co-partitioning on a shared key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.operators.cleaning import union_tables
from recordlens.operators.sizes import get_shuffle_partitions
from recordlens.operators.skew import (
    estimate_key_counts,
    find_hot_keys,
    add_salt_bucket_counts,
)
from recordlens.session import session_settings
from recordlens.sources.scratch import checkpoint

_ROWS_PER_TASK = 100_000
_COLOCATED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def compute_colocated(
    tables: Sequence[DataFrame], group_col: str, transform: Callable[..., DataFrame]
) -> DataFrame:
    """Apply ``transform`` to tables co-partitioned by ``group_col`` and checkpoint the result.

    The tables must be materialised and share ``group_col`` as a non-null string column. Every join,
    aggregation and window in ``transform`` must include it among its keys. Groups that fit in one
    task are then shuffled only once. Larger groups go through ``transform`` separately, where each
    step shuffles them by its full set of keys.
    """
    keys = union_tables(*[table.select(group_col) for table in tables])
    hot_keys = find_hot_keys(estimate_key_counts(keys, group_col), _ROWS_PER_TASK)
    num_partitions = max(get_shuffle_partitions(keys), keys.count() // _ROWS_PER_TASK)

    def filter_tables(condition: str) -> list[DataFrame]:
        return [
            add_salt_bucket_counts(table, group_col, hot_keys)
            .filter(condition)
            .drop("_parts")
            for table in tables
        ]

    unskewed = tables if hot_keys is None else filter_tables("_parts = 1")
    with session_settings(keys.sparkSession, _COLOCATED_JOIN_CONF):
        result = checkpoint(
            transform(
                *[
                    _repartition_by_group(table, group_col, num_partitions)
                    for table in unskewed
                ]
            )
        )
    return (
        result
        if hot_keys is None
        else result.unionByName(checkpoint(transform(*filter_tables("_parts > 1"))))
    )


def _repartition_by_group(
    rows: DataFrame, group_col: str, num_partitions: int
) -> DataFrame:
    """Repartition by ``group_col`` so that all consumers in a plan reuse the same exchange."""
    # Column pruning and predicate pushdown would give each consumer its own copy of the shuffle.
    # A generator blocks both, and a non-nullable key needs no inferred null filter.
    key = F.coalesce(group_col, F.lit(""))
    payload = F.array(F.struct(*rows.drop(group_col).columns))
    packed = rows.select(key.alias(group_col), payload.alias("_others"))
    return packed.repartition(num_partitions, group_col).select(
        group_col, F.inline_outer("_others")
    )
