"""Deduplication helpers for streams."""

from pyspark.sql import DataFrame

from recordlens.operators.task_helpers import distinct_in_batch


def pre_deduplicate(stream_df: DataFrame) -> DataFrame:
    """Remove most exact duplicates map-side, ahead of ``dropDuplicates``.

    Streaming ``dropDuplicates`` has no partial aggregation before its shuffle, so a heavily
    duplicated row would cause skew by sending all its copies to one task.
    """
    return stream_df.mapInArrow(distinct_in_batch, stream_df.schema.toNullable())
