"""Heavy hitter detection using sketches collected as observed metrics during an existing scan.

Each task keeps a fixed-size frequent-items sketch, and Spark merges them as the tasks finish.
This requires no shuffle and no extra job.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.operators.sizes import estimate_size_bytes, get_shuffle_partitions
from recordlens.session import ObservedMetrics

_KEYS_PER_PARTITION = 32
_MAX_KEYS = 100_000
# A sketch that tracks n keys undercounts any key by at most 3 / n of the total row count.
_TRACKED_PER_KEY = 10
# Every task sends its sketch to the driver, so tables larger than this are sampled.
_SKETCHED_BYTES = 2**28


def approx_top_keys(key: Column | str, most: int) -> Column:
    """Return an aggregate of up to ``most`` top keys, each an ``item`` with an estimated ``count``.

    Every key that occurs in more than ``1.5 / most`` of the rows is included.
    """
    return F.call_function(
        "approx_top_k", key, F.lit(most), F.lit(_TRACKED_PER_KEY * most)
    )


class HeavyHitters:
    """Track the most frequent values of a key across jobs that process rows from a source table."""

    def __init__(self, source_df: DataFrame, key: str) -> None:
        self._table, self._key = source_df, key
        self._most = min(
            _KEYS_PER_PARTITION * get_shuffle_partitions(source_df), _MAX_KEYS
        )
        self._share = min(1.0, _SKETCHED_BYTES / max(estimate_size_bytes(source_df), 1))
        self._sketches: list[ObservedMetrics] = []

    def watch(self, rows: DataFrame, where: Column | None = None) -> DataFrame:
        """Return ``rows`` with a key-counting observation attached. Evaluate the result once."""
        condition = F.lit(True) if where is None else where
        sampled_key = F.when(condition & (F.rand(0) < self._share), F.col(self._key))
        # Spark does not allow rand() inside an observed aggregate, so sample in a separate column.
        with_sampled_key = rows.withColumn("_counted", sampled_key)
        self._sketches.append(
            ObservedMetrics(
                with_sampled_key, items=approx_top_keys("_counted", self._most)
            )
        )
        return self._sketches[-1].rows.drop("_counted")

    def counts(self) -> DataFrame:
        """Return estimated row counts across all passes, for observed non-null keys only."""
        totals = Counter()
        for sketch in self._sketches:
            totals.update(dict(sketch.result().get("items", [])))
        totals.pop(None, None)
        arrow_table = pa.table(
            {"key": list(totals), "rows": [n / self._share for n in totals.values()]}
        )
        schema = f"key {dict(self._table.dtypes)[self._key]}, rows double"
        return self._table.sparkSession.createDataFrame(arrow_table, schema)


def find_frequent_values(rows: DataFrame, support_denominator: int) -> DataFrame:
    """Find the string column values, including null, in over ``1 / support_denominator`` of rows.

    A sketch of each column yields a bounded set of candidates, and a second scan counts them, so
    the result is exact. Rare values, which are the vast majority, are never shuffled.

    Returns:
        Each frequent ``column_name`` and ``value`` with its ``row_count`` and ``share``.
    """
    sketches = [
        approx_top_keys(column, 2 * support_denominator)["item"]
        for column in rows.columns
    ]
    total_rows, *candidates = rows.agg(F.count("*"), *sketches).first()
    candidate_structs = [
        F.when(
            F.isnull(column) | F.col(column).isin(values),
            F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value")),
        )
        for column, values in zip(rows.columns, candidates)
    ]
    return (
        rows.select(F.inline(F.array(*candidate_structs)))
        .filter(F.isnotnull("column_name"))
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") * support_denominator > total_rows)
        .withColumn("share", F.col("row_count") / total_rows)
    )
