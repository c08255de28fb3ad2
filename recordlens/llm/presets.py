"""Defaults shared by the standalone jobs and the end-to-end pipeline."""

from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from recordlens.sources.tables import table_path

STANDARD_MIX = MappingProxyType(
    {"weights": (3, 1, 2), "total_share": 1.5, "max_repeats": 2}
)


def read_trusted_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ids of documents that ``labels`` marks as high quality and does not flag toxic."""
    labels = spark.read.parquet(table_path(input_dir, "labels"))
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")
