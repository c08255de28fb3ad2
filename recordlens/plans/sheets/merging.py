"""Merging of duplicate person records into one record per person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CONFIDENCE_PRIORITY = ["high", "medium", "low"]
# The columns in each group are only meaningful together, so they must come from the same row.
_ATOMIC_COLUMN_GROUPS = [
    ["birth_city", "birth_state"],
    ["address", "city", "state"],
    ["spouse", "marriage_date"],
    ["ad_date", "ad_link", "ad_id"],
]


def merge_person_records(people: DataFrame) -> DataFrame:
    """Merge rows by ``name_id``, picking non-null values by highest confidence, then first row."""
    confidence_rank = F.nullifzero(
        F.array_position(F.lit(_CONFIDENCE_PRIORITY), F.col("confidence"))
    )
    sort_key = F.struct(
        F.coalesce(confidence_rank, F.lit(len(_CONFIDENCE_PRIORITY) + 1)), "row_id"
    )
    ungrouped = people.drop(
        "row_id", "name_id", *[c for group in _ATOMIC_COLUMN_GROUPS for c in group]
    )
    column_groups = {
        f"fact_{group[0]}": group
        for group in _ATOMIC_COLUMN_GROUPS + [[c] for c in ungrouped.columns]
    }

    fallback_key = F.when(F.isnull("name_id"), F.col("row_id")).alias("unlabelled")
    merged = people.groupBy("name_id", fallback_key).agg(
        F.min("row_id").alias("row_id"),
        F.count("*").alias("merged_rows"),
        *[
            F.min_by(
                F.struct(*group), F.when(F.coalesce(*group).isNotNull(), sort_key)
            ).alias(name)
            for name, group in column_groups.items()
        ],
    )
    flattened = merged.select("*", *[f"{name}.*" for name in column_groups])
    return flattened.select("row_id", "merged_rows", *people.drop("row_id").columns)
