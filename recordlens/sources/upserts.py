"""Upserts that rewrite only the affected partitions.

A table is a directory ``<name>`` with one ``part=<value>`` subdirectory per partition, each
replaced like any other output. A key always maps to the same partition, so a plain read returns
each key once even after an interrupted upsert, and retrying that upsert completes it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.session import ObservedMetrics
from recordlens.sources.outputs import Outputs
from recordlens.sources.scratch import temporary_tables

PARTITION_COLUMN = "part"
NUM_PARTITIONS_KEY = "spark.recordlens.upsert.partitions"

_DEFAULT_PARTITIONS = 8
_SECONDS_PER_DAY = 86_400


def partition_by_hash(outputs: Outputs, table_name: str, key: str) -> Column:
    """Return an expression that hashes keys into evenly sized partitions, named like ``3-of-8``.

    A new table takes its partition count from the ``NUM_PARTITIONS_KEY`` session config. An
    existing table keeps its original count, regardless of the current config.
    """
    existing_counts = [
        value.rpartition("-")[2]
        for value in outputs.partitions(table_name, PARTITION_COLUMN)
    ]
    configured_count = outputs.spark.conf.get(
        NUM_PARTITIONS_KEY, str(_DEFAULT_PARTITIONS)
    )
    num_partitions = int(existing_counts[0] if existing_counts else configured_count)
    return F.concat(
        F.pmod(F.xxhash64(key), F.lit(num_partitions)) + 1,
        F.lit(f"-of-{num_partitions}"),
    )


def partition_by_day(timestamp_col: str) -> Column:
    """Return a UTC date partition expression, for tables where updates mostly affect recent days."""
    epoch_day = F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(epoch_day).cast("string")


def upsert(
    outputs: Outputs,
    table_name: str,
    updates_df: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
    partition_expr: Column,
) -> list[str]:
    """Merge updates into a stored table and return the partitions that were rewritten.

    The updates are materialized once, and the affected partitions are collected as an observed
    metric in the same pass. Files in other partitions are neither read nor written.

    Args:
        deduplicate: Reduces the union of existing rows and updates to one row per key.
        partition_expr: Must depend only on the key, as ``partition_by_hash`` and
            ``partition_by_day`` do.
    """
    if outputs.has(table_name):
        raise ValueError(
            f"{outputs.folder}/{table_name} holds a table that has no partitions"
        )
    with temporary_tables(updates_df.sparkSession) as materialize:
        metrics = ObservedMetrics(updates_df, touched=F.collect_set(partition_expr))
        updates_df = materialize(metrics.rows)
        if affected_partitions := sorted(metrics.result().get("touched", [])):
            existing_df = outputs.read_partitions(
                table_name, updates_df.schema, PARTITION_COLUMN, affected_partitions
            )
            merged_df = deduplicate(existing_df.unionByName(updates_df)).withColumn(
                PARTITION_COLUMN, partition_expr
            )
            outputs.replace_partitions(table_name, merged_df, PARTITION_COLUMN)
    return affected_partitions
