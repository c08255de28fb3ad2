"""Deduplication, conflict detection and column profiling for the sheets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.operators.cleaning import union_tables
from recordlens.operators.joins import join_by_key

_MAX_SHUFFLED_VALUE_BYTES = 256


def deduplicate_rows(sheet: DataFrame) -> DataFrame:
    """Deduplicate on all other columns, keeping the minimum ``row_id`` and counting ``copies``."""
    data_columns = [column for column in sheet.columns if column != "row_id"]
    deduplicated = sheet.groupBy(data_columns).agg(
        F.min("row_id").alias("row_id"), F.count("*").alias("copies")
    )
    return deduplicated.select("row_id", "copies", *data_columns)


def find_field_conflicts(sheet: DataFrame, key: str) -> DataFrame:
    """Return each key and string ``field`` with multiple ``versions``, and their min and max."""
    # Most keys have a single row, so only unpivot the duplicated ones.
    duplicate_keys = sheet.groupBy(key).count().filter(F.col("count") > 1)
    unpivoted = join_by_key(sheet, duplicate_keys, key, "left_semi").unpivot(
        key, None, "field", "value"
    )
    versions = (
        unpivoted.dropna()
        .distinct()
        .groupBy(key, "field")
        .agg(
            F.count("*").alias("versions"),
            F.min("value").alias("first_version"),
            F.max("value").alias("last_version"),
        )
    )
    return versions.filter(F.col("versions") > 1)


def profile_columns(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts and min/max lengths per sheet and column."""
    value_counts = union_tables(
        *[
            _values(sheet).withColumn("sheet", F.lit(name))
            for name, sheet in sheets.items()
        ]
    )
    return value_counts.groupBy("sheet", "column_name").agg(
        F.sum("cells").alias("row_count"),
        F.sum(F.when(F.isnull("length"), F.col("cells"))).alias("missing"),
        F.count("length").alias("distinct_values"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
    )


def _values(sheet: DataFrame) -> DataFrame:
    """Return the ``length`` and frequency (``cells``) of each distinct value in each column.

    Every column also gets a null placeholder with a count of zero, so empty sheets are profiled.
    """
    string_values = F.array(*[F.col(column).cast("string") for column in sheet.columns])
    cells = sheet.select(F.posexplode(string_values).alias("number", "value"))
    # Replace long strings with their SHA-256 digest and length to reduce shuffle size.
    is_long = F.octet_length("value") > _MAX_SHUFFLED_VALUE_BYTES
    value_counts = cells.groupBy(
        "number",
        F.when(is_long, F.sha2("value", 256)).otherwise(F.col("value")).alias("value"),
        F.when(is_long, F.length("value")).alias("length"),
    ).agg(F.count("*").alias("cells"))

    column_indices = sheet.sparkSession.range(0, len(sheet.columns), numPartitions=1)
    placeholders = column_indices.select(
        F.col("id").cast("int").alias("number"), F.lit(0).alias("cells")
    )
    return value_counts.unionByName(placeholders, allowMissingColumns=True).select(
        F.get(F.lit(sheet.columns), "number").alias("column_name"),
        F.coalesce("length", F.length("value")).alias("length"),
        "cells",
    )
