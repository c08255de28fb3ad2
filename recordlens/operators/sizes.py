"""Size-based planning helpers. None of them scans the data."""

from pyspark.sql import DataFrame

# Typical size of a Parquet row group, the smallest unit that a task can read.
_ROW_GROUP_BYTES = 128 * 2**20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, derived from its input file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether a table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= conf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return rows.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle, ahead of expensive per-row work.

    Input with many files or row groups is already read in parallel, so it is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    has_few_row_groups = estimate_size_bytes(df) < _ROW_GROUP_BYTES * num_cores / 2
    if has_few_row_groups and len(df.inputFiles()) < num_cores / 2:
        return df.repartition(num_cores)
    return df
