"""Read and write bucketed tables, which can be joined on the bucket key without a shuffle.

Spark only gets bucketing metadata from a catalog. Here the metadata is stored in the manifest, and
the table is registered in the session catalog just long enough to resolve it. The directory is
therefore self-contained and can be read from any session.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from recordlens.sources.files import Files
from recordlens.sources.outputs import Outputs


def write_bucketed_table(
    outputs: Outputs,
    name: str,
    df: DataFrame,
    key: str,
    num_buckets: int,
    **properties: str,
) -> DataFrame:
    """Overwrite an output with one sorted file per bucket. ``properties`` go in its manifest."""
    table_spec = {
        "columns": df.schema.toNullable().toDDL(),
        "key": key,
        "buckets": num_buckets,
    }
    with outputs.replacing(name, **table_spec, **properties) as path, _temp_table_name(
        outputs.spark
    ) as table_name:
        writer = (
            df.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(
            table_name, format="parquet", path=Files(outputs.spark, path).absolute(path)
        )
    return read_bucketed_table(outputs, name)


def read_bucketed_table(outputs: Outputs, name: str) -> DataFrame:
    """Read a table written by ``write_bucketed_table``, preserving its bucketing metadata."""
    spark = outputs.spark
    path = outputs.current_path(name)
    table_spec = outputs.manifest(name).properties
    key = table_spec["key"]
    location = Files(spark, path).absolute(path)
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({table_spec['columns']}) USING parquet CLUSTERED BY (`{key}`) "
            f"SORTED BY (`{key}`) INTO {table_spec['buckets']} BUCKETS LOCATION '{escaped_location}'"
        )
        return spark.table(table_name).withMetadata(
            key, {"buckets": table_spec["buckets"]}
        )


def is_bucketed(df: DataFrame, key: str) -> bool:
    """Return whether ``df`` came from ``read_bucketed_table`` and is bucketed by ``key``."""
    return "buckets" in df.schema[key].metadata


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table. On exit, drop the table but keep its files."""
    table_name = f"recordlens_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
