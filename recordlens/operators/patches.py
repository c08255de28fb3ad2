"""Join a wide table to patches that match few of its rows but may be too large to broadcast."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.operators.heavy_hitters import HeavyHitters
from recordlens.operators.joins import join_lookup, mark_possible_matches, salted_enrich
from recordlens.operators.sizes import fits_broadcast
from recordlens.sources.scratch import checkpoint, checkpoint_split

# A row-level transform. It must leave rows unchanged where the condition column is false.
PostJoinTransform = Callable[[DataFrame, Column], DataFrame]


def join_patches(
    df: DataFrame,
    patches: DataFrame,
    key: str,
    post_join: PostJoinTransform | None = None,
) -> DataFrame:
    """Left join a patch table that has one row per key, scanning ``df`` only once.

    The patches are broadcast if small enough. Otherwise, a single scan tracks hot keys and uses a
    Bloom filter of the patches to split the rows into two checkpointed sets. Only the rows that
    may match are shuffled, with their hot keys salted.

    Args:
        post_join: Applied to each row as soon as its patch is resolved, before checkpointing. It
            may filter, explode or observe rows. If set, the result is always materialized.
    """

    def apply_post_join(resolved: DataFrame) -> DataFrame:
        return checkpoint(post_join(resolved, F.lit(True))) if post_join else resolved

    patch_fields = [field for field in patches.schema if field.name != key]
    if fits_broadcast(patches):
        patched = apply_post_join(join_lookup(df, patches, key))
    else:
        patches, heavy_hitters, may_match = (
            checkpoint(patches),
            HeavyHitters(df, key),
            F.col("is_likely"),
        )
        null_padded = df.withColumns(
            {field.name: F.lit(None).cast(field.dataType) for field in patch_fields}
        )
        flagged = mark_possible_matches(null_padded, patches, [key], "is_likely")
        flagged = heavy_hitters.watch(
            flagged.withColumn("is_likely", may_match & F.isnotnull(key)), may_match
        )
        transformed = post_join(flagged, ~may_match) if post_join else flagged
        candidates, unmatched = checkpoint_split(transformed, "is_likely")
        joined = salted_enrich(
            candidates.select(df.columns), patches, key, counts=heavy_hitters.counts()
        )
        patched = apply_post_join(joined).unionByName(unmatched)
    return patched.select(*df.columns, *[field.name for field in patch_fields])
