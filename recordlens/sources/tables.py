"""Read and write input tables, each stored as a Parquet file or directory ``<table>.parquet``.

The ``ads`` table may be partitioned by state, using the layout produced by ``write_table``.
"""

from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.functions.text import MISSING
from recordlens.operators.cleaning import clean_cells
from recordlens.session import run_concurrently
from recordlens.sources.files import Files
from recordlens.sources.schemas import (
    SHEET_SCHEMAS,
    TABLE_SCHEMAS,
    SchemaError,
    find_schema_errors,
)

# Cap the micro-batch size so that a failure while processing a backlog loses only one batch of work.
_BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": 2**40}

STATE_PARTITION_COLUMN = "state_folder"


def table_path(input_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{input_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, input_dir: str, name: str, /, **cells: str
) -> DataFrame:
    """Read a table with its declared schema, cleaning the values of manually entered sheets.

    Keyword arguments such as ``state="MA"`` are equality filters. Unlike a downstream filter on the
    cleaned value, they are pushed down to the Parquet scan, which can skip whole row groups. If the
    table is partitioned by state, a ``state`` filter also enables partition pruning.
    """
    df = read_as_typed(spark, input_dir, name, cells.get("state"))
    for column, value in cells.items():
        df = df.filter(F.col(column).contains(value))
    if name in SHEET_SCHEMAS:
        df = clean_cells(df)
    for column, value in cells.items():
        df = df.filter(F.col(column) == value)
    return df


def read_as_typed(
    spark: SparkSession, input_dir: str, name: str, state: str | None = None
) -> DataFrame:
    """Read a raw table without cleaning it, pruning partitions by ``state`` if given."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(input_dir, name))
    if state is not None and STATE_PARTITION_COLUMN in df.columns:
        df = df.filter(F.col(STATE_PARTITION_COLUMN) == state_folder(F.lit(state)))
    return df.drop(STATE_PARTITION_COLUMN)


def state_folder(state: Column) -> Column:
    """Return a state's partition value: its two-letter uppercase code, or else ``other``."""
    code = F.btrim(state, F.lit(" \t"))
    return F.when(code.rlike(r"\A[A-Z]{2}\z") & (code != MISSING), code).otherwise(
        "other"
    )


def write_table(rows: DataFrame, path: str, name: str) -> None:
    """Write an input table's raw values to a new directory, partitioning ``ads`` by state.

    Rebalancing handles skew: a large state is split across tasks and a small one gets a single file.
    """
    if name == "ads" and not rows.isEmpty():
        ads_df = rows.withColumn(STATE_PARTITION_COLUMN, state_folder(F.col("state")))
        ads_df.hint("rebalance", STATE_PARTITION_COLUMN).write.parquet(
            path, partitionBy=STATE_PARTITION_COLUMN
        )
    else:
        rows.write.parquet(path)


def read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [read_table(spark, input_dir, name) for name in names]


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, with the same schema and cleaning as ``read_table``."""
    limit_options = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else _BATCH_LIMIT_OPTIONS
    )
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(**limit_options)
    # Partition discovery requires a plain path, while streaming a single file requires a glob.
    path = table_path(input_dir, name)
    glob_pattern = table_path(input_dir, "{" + name + "}")
    df = reader.parquet(path if Files(spark, path).is_folder(path) else glob_pattern)
    return clean_cells(df.drop(STATE_PARTITION_COLUMN)) if name in SHEET_SCHEMAS else df


def validate_table_schemas(spark: SparkSession, input_dir: str, *names: str) -> None:
    """Validate file schemas against the declared ones, raising one error with all mismatches."""

    def get_table_errors(name: str) -> list[str]:
        return find_schema_errors(
            spark.read.parquet(table_path(input_dir, name)), TABLE_SCHEMAS[name], name
        )

    errors_per_table = run_concurrently(
        spark, [partial(get_table_errors, name) for name in names]
    )
    if errors := list(chain.from_iterable(errors_per_table)):
        raise SchemaError("; ".join(errors))
