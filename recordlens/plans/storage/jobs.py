"""Jobs that optimize large input directories. They affect performance only, not results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.operators.cleaning import union_tables
from recordlens.operators.heavy_hitters import find_frequent_values
from recordlens.plans.geocoding.index import INDEX_TABLE, write_index
from recordlens.sources.files import Files
from recordlens.sources.outputs import Outputs
from recordlens.sources.schemas import TABLE_SCHEMAS
from recordlens.sources.tables import (
    STATE_PARTITION_COLUMN,
    read_as_typed,
    read_table,
    table_path,
    write_table,
)

# The columns of each sheet that jobs use as grouping or join keys.
_KEY_COLUMNS = {
    "ads": ["name", "city", "state", "ad_id", "name_id"],
    "people": ["name", "city", "ad_id", "name_id"],
    "listings": ["name", "street_address", "city"],
}


def arrange_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the input tables, partitioning ads by state and indexing the gazetteer.

    Single-state jobs then benefit from partition pruning, and lookups do not shuffle the gazetteer.
    Raw values are copied unchanged.

    Returns:
        Each written ``table``, its ``state_folder`` if it is partitioned, and the ``row_count``.
        Empty tables and partitions are omitted.
    """
    outputs = Outputs(spark, output_dir)
    files = Files(spark, input_dir)
    if Files(spark, outputs.folder).absolute(outputs.folder) == files.absolute(
        input_dir
    ):
        raise ValueError("The arranged tables need a folder of their own")
    tables = {}
    for name in filter(
        lambda name: files.exists(table_path(input_dir, name)), TABLE_SCHEMAS
    ):
        with outputs.replacing(f"{name}.parquet") as path:
            write_table(read_as_typed(spark, input_dir, name), path, name)
        tables[name] = spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            table_path(outputs.folder, name)
        )
    if not tables:
        raise FileNotFoundError(f"{input_dir} holds no input table")
    if "gazetteer" in tables:
        tables[INDEX_TABLE] = write_index(outputs.folder, outputs)

    def select_table_and_partition(name: str, df: DataFrame) -> DataFrame:
        partition = (
            F.col(STATE_PARTITION_COLUMN)
            if STATE_PARTITION_COLUMN in df.columns
            else F.lit(None)
        )
        return df.select(
            F.lit(name).alias("table"),
            partition.cast("string").alias(STATE_PARTITION_COLUMN),
        )

    all_rows = union_tables(
        *[select_table_and_partition(name, df) for name, df in tables.items()]
    )
    return all_rows.groupBy("table", STATE_PARTITION_COLUMN).agg(
        F.count("*").alias("row_count")
    )


def index_gazetteer(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``gazetteer_index``, a bucketed table with one coordinate pair per address.

    If the output directory is the input directory, all lookups there use the index until the
    gazetteer's files change.

    Returns:
        The index: each ``address_key`` with its ``lon`` and ``lat``.
    """
    return write_index(input_dir, Outputs(spark, output_dir))


def dominant_keys(spark: SparkSession, input_dir: str, one_in: int = 100) -> DataFrame:
    """Find hot keys that skew joins: values in more than ``1 / one_in`` of a sheet's rows.

    Returns:
        Each hot key's ``sheet``, ``column_name`` and ``value``, with its exact ``row_count`` and
        its ``share`` of the sheet's rows. Null counts as a value.
    """
    hot_keys = [
        find_frequent_values(
            read_table(spark, input_dir, name).select(columns), one_in
        ).select(F.lit(name).alias("sheet"), "*")
        for name, columns in _KEY_COLUMNS.items()
    ]
    return union_tables(*hot_keys)
