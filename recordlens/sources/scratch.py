"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from recordlens.session import run_concurrently, session_settings
from recordlens.sources.files import Files

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# With one open writer per output partition, tasks can skip sorting their rows before the write.
_CONCURRENT_WRITERS_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def get_scratch_dir(spark: SparkSession) -> str:
    """The session's own folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="recordlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame in the scratch directory, where it survives executor loss.

    The data is stored as Parquet, so downstream steps benefit from column pruning and Spark plans
    joins from the actual table size. The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    checkpointed_df = _stored(rows, path)
    Files(spark, path).remove_at_exit(path)
    return checkpointed_df


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(checkpoint, df) for df in dfs]
    )


def checkpoint_split(rows: DataFrame, flag_col: str) -> list[DataFrame]:
    """Checkpoint a DataFrame in one pass and split it by ``flag_col`` into true and false rows."""
    spark = rows.sparkSession
    schema = rows.drop(flag_col).schema
    path = new_scratch_path(spark, "step")
    with session_settings(spark, _CONCURRENT_WRITERS_CONFIG):
        rows.write.parquet(path, partitionBy=flag_col)
    files = Files(spark, path)
    files.remove_at_exit(path)
    partition_paths = ([f"{path}/{flag_col}={value}"] for value in ("true", "false"))
    return [
        spark.read.schema(schema).parquet(*filter(files.exists, paths))
        for paths in partition_paths
    ]


def make_rolling_checkpointer(spark: SparkSession) -> Store:
    """Return a checkpoint function that deletes the previous checkpoint after writing the next."""
    previous_paths: list[str] = []

    def materialize(rows: DataFrame) -> DataFrame:
        path = new_scratch_path(spark, "step")
        checkpointed_df = _stored(rows, path)
        files = Files(spark, path)
        files.remove_at_exit(path)
        if previous_paths:
            files.remove(previous_paths.pop())
        previous_paths.append(path)
        return checkpointed_df

    return materialize


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a checkpoint function whose tables are deleted when the context exits.

    Inside the context, each step's shuffle files are cleaned up as soon as it finishes, so a
    multi-step job only needs enough disk space for its largest step.
    """
    with ExitStack() as cleanup, session_settings(spark, _SHUFFLE_CLEANUP_CONFIG):

        def materialize(rows: DataFrame) -> DataFrame:
            path = new_scratch_path(spark, "step")
            cleanup.callback(Files(spark, path).remove, path)
            return _stored(rows, path)

        yield materialize


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
