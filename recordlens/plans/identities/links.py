"""Link researched people to ads using the labels in ``name_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.functions.text import split_distinct, pieces
from recordlens.operators.bloom import NO_FILTER, BloomFilter
from recordlens.operators.heavy_hitters import HeavyHitters
from recordlens.operators.joins import (
    join_lookup,
    join_by_key,
    mark_possible_matches,
    salted_join,
    suffix_shared_columns,
)
from recordlens.operators.patches import join_patches
from recordlens.operators.sizes import fits_broadcast, get_shuffle_partitions
from recordlens.operators.spelling import one_edit_join
from recordlens.sources.scratch import checkpoint


def get_latest_fixes(name_fixes: DataFrame) -> DataFrame:
    """Return the ``fixed_id`` and ``fix_id`` of the latest complete fix for each ``name``."""
    return (
        name_fixes.dropna(subset=["name", "name_id"])
        .groupBy("name")
        .agg(
            F.max_by("name_id", "fix_id").alias("fixed_id"),
            F.max("fix_id").alias("fix_id"),
        )
    )


def correct_labels(ads: DataFrame, name_fixes: DataFrame) -> DataFrame:
    """Overwrite each ad's ``name_id`` with the latest fix matching its full name, if any.

    Appends ``old_name_id`` and the applied ``fix_id`` so every change is traceable. The ads are
    materialized when the fixes are too large to broadcast, so pass only the required columns.
    """
    corrected = join_patches(ads, get_latest_fixes(name_fixes), "name").withColumns(
        {"old_name_id": F.col("name_id"), "name_id": F.coalesce("fixed_id", "name_id")}
    )
    return corrected.select(*ads.columns, "old_name_id", "fix_id")


def compute_fix_outcomes(ads: DataFrame, name_fixes: DataFrame) -> DataFrame:
    """Return each fix with its ``status`` and its counts of matched ``ads`` and ``changed`` ads."""
    latest_fixes = checkpoint(get_latest_fixes(name_fixes))
    candidate_ads = mark_possible_matches(
        ads, latest_fixes, ["name"], "is_named"
    ).filter("is_named")
    label_counts = join_by_key(
        candidate_ads.groupBy("name", "name_id").count(), latest_fixes, "name"
    )
    is_changed = ~F.col("name_id").eqNullSafe(F.col("fixed_id"))
    fix_counts = label_counts.groupBy("fix_id").agg(
        F.sum("count").alias("ads"),
        F.sum(F.when(is_changed, F.col("count"))).alias("changed"),
    )
    latest_fix_counts = join_lookup(
        latest_fixes.select("fix_id", "fixed_id"), fix_counts, "fix_id"
    )
    status = (
        F.when(F.isnull("name") | F.isnull("name_id"), "incomplete")
        .when(F.isnull("fixed_id"), "overruled")
        .when(F.isnull("ads"), "unmatched")
        .when(F.isnull("changed"), "needless")
        .otherwise("applied")
    )
    outcomes = join_lookup(name_fixes, latest_fix_counts, "fix_id").withColumn(
        "status", status
    )
    return outcomes.select(*name_fixes.columns, "status", "ads", "changed").fillna(0)


def explode_ad_labels(ads: DataFrame) -> DataFrame:
    """Explode each ad into one row per distinct, non-empty label."""
    return ads.withColumn("name_id", F.explode(split_distinct("name_id")))


def link_people_to_ads(
    people: DataFrame, ads: DataFrame, name_fixes: DataFrame
) -> DataFrame:
    """Left join people to the corrected ads, with one row per mention of the person's label.

    Columns present in both sheets are suffixed ``_x`` for the person and ``_y`` for the ad.

    A Bloom filter is built from the people's labels. A single scan of the ads then applies the
    fixes and filters out mentions of labels missing from ``people``. Both passes also sketch their
    hot keys. Sheets small enough to broadcast are not shuffled by label and need no filter.
    """
    people_sketch = HeavyHitters(people, "name_id")
    ads_sketch = HeavyHitters(ads, "name_id")
    can_broadcast, bloom_filter, person_counts = (
        all(map(fits_broadcast, (people, ads))),
        NO_FILTER,
        None,
    )
    if not can_broadcast:
        labels = people_sketch.watch(people.select("name_id"))
        bloom_filter = BloomFilter.of(labels, ["name_id"], people.count()).stored()
        person_counts = None if bloom_filter is NO_FILTER else people_sketch.counts()

    def extract_mentions(patched_ads: DataFrame, is_resolved: Column) -> DataFrame:
        split_labels = F.when(is_resolved, pieces(F.coalesce("fixed_id", "name_id")))
        mentions = patched_ads.withColumn(
            "name_id", F.explode(split_labels.otherwise(F.array("name_id")))
        )
        flagged = bloom_filter.mark(mentions, ["name_id"], "is_wanted")
        candidates = flagged.filter(F.col("is_wanted") | ~is_resolved).drop("is_wanted")
        return ads_sketch.watch(candidates, is_resolved)

    mentions = join_patches(
        ads, get_latest_fixes(name_fixes), "name", extract_mentions
    ).select(ads.columns)
    people, mentions = suffix_shared_columns(people, mentions, "name_id")
    if can_broadcast and fits_broadcast(mentions):
        linked = people.repartition(get_shuffle_partitions(people)).join(
            mentions, "name_id", "left"
        )
    else:
        key_counts = {"left_counts": person_counts, "right_counts": ads_sketch.counts()}
        linked = salted_join(people, mentions, "name_id", "left", **key_counts)
    return linked.select(*people.columns, *mentions.drop("name_id").columns)


def compute_label_coverage(people: DataFrame, ads: DataFrame) -> DataFrame:
    """Count ``persons`` and ``ads`` per label, with a ``status`` showing which sheets have it."""
    person_labels = people.select("name_id", F.lit(True).alias("is_person")).dropna()
    ad_labels = explode_ad_labels(ads).select(
        "name_id", F.lit(False).alias("is_person")
    )
    counts = (
        person_labels.unionByName(ad_labels)
        .groupBy("name_id")
        .agg(
            F.count_if("is_person").alias("persons"),
            F.count_if(~F.col("is_person")).alias("ads"),
        )
    )
    status = (
        F.when(F.col("ads") == 0, "person_only")
        .when(F.col("persons") == 0, "ad_only")
        .otherwise("linked")
    )
    return counts.withColumn("status", status)


def find_near_matches(coverage: DataFrame) -> DataFrame:
    """Pair unlinked person labels with unlinked ad labels at an edit distance of one."""
    unlinked = checkpoint(coverage.filter(F.col("status") != "linked"))
    person_labels = unlinked.filter(F.col("status") == "person_only").select(
        F.col("name_id").alias("person_name_id"), "persons"
    )
    ad_labels = unlinked.filter(F.col("status") == "ad_only").select(
        F.col("name_id").alias("ad_name_id"), "ads"
    )
    pairs = one_edit_join(person_labels, "person_name_id", ad_labels, "ad_name_id")
    return pairs.select("person_name_id", "ad_name_id", "persons", "ads")
