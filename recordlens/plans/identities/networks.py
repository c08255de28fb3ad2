"""Build networks of advertisers who placed ads together."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.functions.text import split_distinct
from recordlens.operators.components import connected_components, label_components
from recordlens.operators.joins import join_lookup, join_by_key
from recordlens.operators.summaries import get_top_labels
from recordlens.session import run_concurrently
from recordlens.sources.scratch import checkpoint


def build_business_networks(ads: DataFrame) -> DataFrame:
    """Return each label's number of ``partners`` and its ``network`` (connected component)."""
    labels = F.sort_array(split_distinct("name_id")).alias("labels")
    # A firm is a distinct set of labels, identified by the row ID of its first ad.
    firms = checkpoint(ads.groupBy(labels).agg(F.min("row_id").alias("firm")))
    star_edges = firms.select(
        F.get("labels", 0), F.explode(F.slice("labels", 2, F.size("labels")))
    )
    tasks = [partial(_count_partners, firms), partial(connected_components, star_edges)]
    partner_counts, components = run_concurrently(ads.sparkSession, tasks)
    return label_components(
        partner_counts, "name_id", components, "network", "network_size"
    )


def _count_partners(firms: DataFrame) -> DataFrame:
    """Compute the exact number of distinct partners for each label.

    Labels that belong to exactly the same firms form an equivalence class (``circle``) and have
    the same partner count. Counting is done per class, since even ads with many labels produce
    few classes.
    """
    members = firms.select(
        F.when(F.size("labels") > 1, F.col("firm")).alias("firm"),
        F.explode("labels").alias("name_id"),
    )
    # A label may have too many firms to collect, so use a 128-bit XOR fingerprint of the set.
    hashes = [
        F.when(F.isnotnull("firm"), F.xxhash64(F.lit(seed), "firm")) for seed in (0, 1)
    ]
    fingerprint = F.concat_ws(":", *map(F.bit_xor, hashes)).alias("circle")
    label_classes = checkpoint(members.groupBy("name_id").agg(fingerprint))
    representatives = label_classes.groupBy("circle").agg(
        F.min("name_id").alias("name_id"), F.count("*").alias("labels")
    )
    memberships = checkpoint(
        join_by_key(members.dropna(), representatives, "name_id").drop("name_id")
    )
    reachable_counts = _count_reachable_labels(
        memberships, firms.select("firm", F.size("labels").alias("size"))
    )
    partner_count = F.zeroifnull(F.col("reach") - 1).alias("partners")
    return join_lookup(label_classes, reachable_counts, "circle").select(
        "name_id", partner_count
    )


def _count_reachable_labels(memberships: DataFrame, firm_sizes: DataFrame) -> DataFrame:
    """Count the distinct labels across all firms of each equivalence class (``circle``).

    The largest firm contributes its size directly, so only the remaining firms are expanded.
    """
    top_firms = get_top_labels(
        join_by_key(memberships, firm_sizes, "firm"), ["circle"], "firm", "size"
    )
    largest_firms = checkpoint(top_firms.toDF("circle", "largest", "size"))
    other_firms = join_by_key(
        memberships.drop("labels"), largest_firms, "circle"
    ).filter("firm <> largest")
    neighbors = memberships.withColumnRenamed("circle", "fellow")
    largest_firm_members = neighbors.withColumnRenamed("firm", "largest")
    neighbor_pairs = join_by_key(other_firms, neighbors, "firm")
    additional_counts = (
        join_by_key(
            neighbor_pairs, largest_firm_members, ["largest", "fellow"], "left_anti"
        )
        .select("circle", "fellow", "labels")
        .distinct()
        .groupBy("circle")
        .agg(F.sum("labels").alias("further"))
    )
    reachable_count = (F.col("size") + F.zeroifnull("further")).alias("reach")
    return largest_firms.join(additional_counts, "circle", "left").select(
        "circle", reachable_count
    )
