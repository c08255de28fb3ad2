"""Distributed stage of the prefix-tree join: partitions ordered token sets across tasks.

Two similar sets must share a token in their prefixes. Sets with the same prefix token form a
*cell*, and cells with the same minimum node are merged to limit how often a set is replicated. A
pair is counted only in the cell of its first shared token, and therefore exactly once.

An oversized cell is split into blocks that are joined pairwise. Its sets are first compared with
one of them, the *pivot*. Those close to the pivot form a *core* and are not compared with each
other, so a large cluster of near-duplicates of one text needs only linear work.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.llm.dedup.classes import LINK_SUMMARY_SCHEMA, summarise_links
from recordlens.llm.dedup.prefix_tree import find_similar_pairs
from recordlens.operators.joins import join_lookup, join_by_key
from recordlens.operators.summaries import top_label
from recordlens.sources.scratch import Store

_TOKENS_PER_BLOCK = 250_000
_NO_PIVOT = -1


def min_required_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of tokens a set of ``size`` must share with any similar set."""
    numerator, denominator = threshold.as_integer_ratio()
    return F.expr(f"(size * {numerator} + {denominator - 1}) DIV {denominator}")


def link_similar_sets(
    sets: DataFrame,
    threshold: Fraction,
    count_links: bool,
    sets_per_block: int,
    store: Store,
) -> DataFrame:
    """Link similar sets and return the link summaries.

    ``sets`` must have the columns ``node``, ``copies``, ``size`` and ``tokens``. Without
    ``count_links``, cores are larger: the components are still correct, but the counts are not.
    """
    # Clamp the load so that blocks are limited by both set and token count, and no set exceeds one.
    min_load = F.lit(_TOKENS_PER_BLOCK // sets_per_block)
    load = F.least(F.greatest("size", min_load), F.lit(_TOKENS_PER_BLOCK))
    members = store(
        _assign_cells(sets, threshold).withColumn("load", load).drop("size")
    )
    cell_loads = members.groupBy("cell").agg(F.sum("load").alias("crowd"))
    oversized_cells = store(cell_loads.filter(F.col("crowd") > _TOKENS_PER_BLOCK))
    if oversized_cells.isEmpty():
        single_block_columns = {
            "pivot": F.lit(_NO_PIVOT),
            "block": F.lit(0),
            "other": F.lit(0),
        }
        return _join_blocks(members.withColumns(single_block_columns), sets, threshold)

    # Jaccard distance is a metric, so sets within half the maximum distance of a pivot are all
    # linked to each other by the triangle inequality.
    core_threshold = (1 + threshold) / 2 if count_links else threshold
    by_node = join_by_key(members, oversized_cells, "cell").groupBy("node")
    pivots = store(by_node.agg(top_label("cell", "crowd").alias("pivot")))
    cores = store(_filter_near_pivot(pivots, sets, core_threshold))
    core_sizes = cores.groupBy("pivot").agg(F.sum("copies").alias("rows"))
    core_links = join_lookup(cores, core_sizes, "pivot").selectExpr(
        "node", "pivot", "rows - copies"
    )
    with_pivots = join_lookup(members, cores.select("node", "pivot"), "node")
    return _join_blocks(_assign_block_pairs(with_pivots), sets, threshold).union(
        core_links
    )


def _assign_cells(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per ``node`` and ``cell``, with the prefix tokens that map it to that cell."""
    prefix = F.slice(
        "tokens",
        1,
        (F.size("tokens") - min_required_overlap(threshold) + 1).cast("int"),
    )
    prefix_tokens = sets.select("node", "size", F.explode(prefix).alias("token"))
    cells = prefix_tokens.groupBy("token").agg(
        F.min("node").alias("cell"), F.count("*").alias("sets")
    )
    members = join_by_key(prefix_tokens, cells.filter("sets > 1"), "token")
    return members.groupBy("cell", "node", "size").agg(
        F.collect_list("token").alias("entries")
    )


def _filter_near_pivot(
    pivots: DataFrame, sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    pivot_sets = sets.selectExpr(
        "node AS pivot", "tokens AS pivot_tokens", "size AS pivot_size"
    )
    joined = join_by_key(join_by_key(pivots, sets, "node"), pivot_sets, "pivot")
    numerator, denominator = min_similarity.as_integer_ratio()
    overlap = F.size(F.array_intersect("tokens", "pivot_tokens")).cast("long")
    is_close = overlap * (numerator + denominator) >= numerator * (
        F.col("size") + F.col("pivot_size")
    )
    return joined.filter(is_close | F.expr("node = pivot")).select(
        "node", "pivot", "copies"
    )


def _assign_block_pairs(members: DataFrame) -> DataFrame:
    """Assign each member a ``block`` and replicate it for every ``other`` block it must join.

    The largest core of a cell gets its own trailing blocks, which are not joined with each other.
    """
    loads = members.groupBy("cell", "pivot").agg(F.sum("load").alias("load"))
    core_load = F.zeroifnull(F.max(F.when(F.isnotnull("pivot"), F.col("load"))))
    layouts = loads.groupBy("cell").agg(
        top_label("pivot", "load").alias("core"),
        F.ceil(core_load / _TOKENS_PER_BLOCK).alias("core_blocks"),
        F.ceil((F.sum("load") - core_load) / _TOKENS_PER_BLOCK).alias("open_blocks"),
    )
    in_core = F.expr("pivot = core")
    node_hash = F.xxhash64("node")
    open_blocks = F.col("open_blocks")
    block = F.when(in_core, open_blocks + F.pmod(node_hash, "core_blocks"))
    n_blocks_to_join = F.when(in_core, open_blocks).otherwise(
        open_blocks + F.col("core_blocks")
    )
    return (
        join_by_key(members, layouts.filter(open_blocks > 0), "cell")
        .withColumn("block", block.otherwise(F.pmod(node_hash, open_blocks)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks_to_join - 1)))
        .fillna({"pivot": _NO_PIVOT})
    )


def _join_blocks(
    assignments: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    def join_pair(members: pa.Table) -> pa.Table:
        return _link_block_pair(members, threshold)

    low = F.least("block", "other").alias("low")
    high = F.greatest("block", "other").alias("high")
    paired = assignments.select("cell", low, high, "block", "node", "pivot", "entries")
    by_block_pair = join_by_key(paired, sets, "node").groupBy("cell", "low", "high")
    return by_block_pair.applyInArrow(join_pair, LINK_SUMMARY_SCHEMA)


def _link_block_pair(members: pa.Table, threshold: Fraction) -> pa.Table:
    """Summarise the links between two blocks, or within one, that are counted in this cell."""
    names = "node", "copies", "size", "pivot", "block", "low", "high"
    nodes, copies, sizes, pivot, block, low, high = (
        members[name].to_numpy() for name in names
    )
    probe_indices = np.flatnonzero(block == low)
    build_indices = np.flatnonzero(block == high)
    links = []
    if len(probe_indices) and len(build_indices):
        tokens = members["tokens"].combine_chunks()
        vocabulary, token_ids = np.unique(
            tokens.flatten().to_numpy(), return_inverse=True
        )
        sets = np.split(token_ids, np.cumsum(tokens.value_lengths().to_numpy())[:-1])
        is_cell_token = np.zeros(len(vocabulary), bool)
        cell_tokens = members["entries"].combine_chunks().flatten().to_numpy()
        is_cell_token[np.searchsorted(vocabulary, cell_tokens)] = True
        for index, matches, first_shared in find_similar_pairs(
            sets, sizes, probe_indices, build_indices, threshold
        ):
            is_unique_pair = (matches < index) | (block[matches] != block[index])
            not_same_core = (pivot[matches] != pivot[index]) | (
                pivot[index] == _NO_PIVOT
            )
            cell_matches = matches[
                is_unique_pair & not_same_core & is_cell_token[first_shared]
            ]
            links.append(np.stack([cell_matches, np.full_like(cell_matches, index)]))
    return summarise_links(nodes, copies, links)
