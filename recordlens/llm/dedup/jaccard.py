"""Exact Jaccard similarity self-join of documents on word shingles, using prefix trees.

1. A prefilter counts the shingles in a fixed part of the hash space across all documents. Most
   documents have enough unique shingles there to rule out any match, and are pruned.
2. The remaining sets are deduplicated into nodes, and their shingles are globally ordered by
   ascending frequency.
3. Sets that share a rare shingle are grouped into a cell and joined using a prefix tree.
"""

from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from recordlens.llm.columns import make_arrow_udf
from recordlens.llm.dedup.cells import min_required_overlap, link_similar_sets
from recordlens.llm.dedup.classes import assign_components
from recordlens.llm.dedup.shingles import shingle_set
from recordlens.llm.documents import (
    DOC_KEY,
    replicate_rows,
    key_columns,
    join_texts,
    wrap_rows,
)
from recordlens.sources.scratch import Store, checkpoint, temporary_tables

# The prefilter samples this multiple of the fraction of shingles that a similar set may lack.
_PREFILTER_MARGIN = Fraction(5, 3)
_MIN_PREFILTER_FRACTION = Fraction(1, 20)
_LEVEL_BITS = 7


def link_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sets_per_block: int = 256,
    count_links: bool = True,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle set holds the distinct ``shingle_words``-word n-grams of the full text, with ASCII
    letters lowercased. A shorter text is a single shingle. Null or wordless texts have no links.

    Each row is treated as a document, even if the row or its id is a duplicate. A null id is never
    the minimum of a component that has a non-null id. Columns other than ``doc_id`` and ``text``
    are ignored, and empty input returns no rows. ``sets_per_block`` limits the work per task and
    does not affect the result.

    Returns:
        One row per input row, with ``doc_id``, ``version``, ``n_shingles``, ``n_links`` (the number
        of other rows linked to it) and ``component_id`` (the minimum id in its connected component,
        including its own). Without ``count_links``, ``n_links`` is omitted and large clusters need
        fewer comparisons.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and shingle_words must be positive"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)

    with temporary_tables(docs.sparkSession) as store:
        sketches = store(_sketches(docs, shingle_words, ratio))
        nodes = store(_prefilter_nodes(sketches, ratio))
        sets = store(
            _order_tokens_by_frequency(
                store(_build_shingle_sets(nodes, docs, shingle_words)), ratio, store
            )
        )
        links = store(
            link_similar_sets(sets, ratio, count_links, sets_per_block, store)
        )
        rows = sketches.select(
            *DOC_KEY, "fingerprint", F.col("size").alias("n_shingles")
        )
        labelled = assign_components(rows, "doc_id", nodes, links, store)
        count_columns = ["n_shingles", "n_links"] if count_links else ["n_shingles"]
        return checkpoint(labelled.select(*DOC_KEY, *count_columns, "component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each ``link_similar_documents`` component, unchanged.

    Rows with the same id and text are deduplicated. Apart from that, all wordless texts are kept.
    """
    components = link_similar_documents(
        docs, shingle_words, threshold, count_links=False
    )
    copies = (
        F.max(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .cast("long")
        .alias("copies")
    )
    copy_counts = components.groupBy(*DOC_KEY).agg(
        F.count("*").alias("present"), copies
    )
    return replicate_rows(wrap_rows(docs, *key_columns()), copy_counts)


def _sketches(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Add a ``row`` id and each shingle set's ``fingerprint``, ``size`` and ``sieved`` sample."""
    sample_fraction = min(
        1, max(_PREFILTER_MARGIN * (1 - threshold), _MIN_PREFILTER_FRACTION)
    )
    max_hash = int(sample_fraction * (2**64 - 1)) - 2**63

    def compute_sketch(text: bytes | None) -> tuple[bytes, int, np.ndarray]:
        shingles = shingle_set(text, width)
        return xxh3_128_digest(shingles), len(shingles), shingles[shingles <= max_hash]

    sketch_udf = make_arrow_udf(
        compute_sketch, "fingerprint binary, size long, sieved array<long>"
    )
    rows = docs.select(
        *key_columns(), sketch_udf(F.col("text").cast("binary")).alias("sketch")
    )
    return rows.select(
        F.monotonically_increasing_id().alias("row"), *DOC_KEY, "sketch.*"
    )


def _prefilter_nodes(sketches: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct sets that may have a match, each with a representative row's key."""
    by_shingle = sketches.select("row", F.explode("sieved").alias("shingle")).groupBy(
        "shingle"
    )
    unique_shingles = by_shingle.agg(
        F.min("row").alias("row"), F.count("*").alias("rows")
    ).filter("rows = 1")
    unique_counts = unique_shingles.groupBy("row").agg(F.count("*").alias("private"))
    candidates = (
        sketches.drop("sieved")
        .filter("size > 0")
        .join(unique_counts, "row", "left")
        .filter(
            F.col("size") - F.zeroifnull("private") >= min_required_overlap(threshold)
        )
    )
    return candidates.groupBy("fingerprint").agg(
        F.min("row").alias("node"),
        F.count("*").alias("copies"),
        F.min("doc_id").alias("least_id"),
        *[F.min_by(column, "row").alias(column) for column in DOC_KEY],
    )


def _build_shingle_sets(nodes: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    texts = join_texts(nodes.select(*DOC_KEY, "node", "copies"), docs)
    shingle_udf = make_arrow_udf(partial(shingle_set, width=width), "array<long>")
    return texts.select(
        "node", "copies", shingle_udf(F.col("text").cast("binary")).alias("set")
    )


def _order_tokens_by_frequency(
    sets: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Return each set's ``size`` and ``tokens``: the shingles shared with other sets, rarest first.

    A token is the shingle's hash with the logarithm of its frequency in the high bits.
    """
    shingles = sets.select("node", F.explode("set").alias("shingle"))
    # Materialise the counts so that adaptive query execution can split skewed shingles in the join.
    shared_shingles = store(shingles.groupBy("shingle").count().filter("count > 1"))
    frequency_bits = F.shiftleft(F.ceil(F.log2("count")), 64 - _LEVEL_BITS)
    token = frequency_bits.bitwiseOR(F.shiftrightunsigned("shingle", _LEVEL_BITS))
    ordered = (
        shingles.join(shared_shingles, "shingle")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(token)).alias("tokens"))
        .join(
            sets.select("node", "copies", F.size("set").cast("long").alias("size")),
            "node",
        )
    )
    return ordered.filter(F.size("tokens") >= min_required_overlap(threshold))
