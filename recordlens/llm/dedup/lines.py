"""Remove boilerplate lines shared by many documents, such as menus, footers and licences.

Line hashes are range-partitioned and sorted by document and position, so a single pass over each
partition sees the retained occurrence of a line before its duplicates. The result per document is a
sparse bitmap of the lines to keep. If the bitmaps are too large to broadcast, the affected texts
are shuffled once to join them. Every step runs in the JVM.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordlens.llm.columns import WHITESPACE, fingerprint, let, null_to_empty
from recordlens.llm.documents import (
    DOC_KEY,
    key_columns,
    unwrap_rows,
    left_join_results,
    wrap_rows,
)
from recordlens.operators.skew import find_frequent_keys
from recordlens.sources.scratch import checkpoint, temporary_tables

_LINES_PER_MASK = 64


def remove_duplicate_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    with_counts: bool = True,
) -> DataFrame:
    """Remove shared lines from each ``text``, optionally adding ``n_lines`` and ``n_dropped``.

    Full texts are split on line feeds. Lines are compared after trimming whitespace and lowercasing
    ASCII letters. If a line has at least ``min_chars`` code points and occurs under at least
    ``min_documents`` ids, all its occurrences in the document with the largest id are kept, and it
    is removed from every other document.

    Every row is returned, even if its text ends up empty. A null or empty text counts as one empty
    line and is left unchanged. Rows with the same id are treated as one document, as are rows with
    a null id, which sorts lowest. The count columns overwrite existing columns of the same name;
    all other columns pass through.
    """
    bitmaps = build_keep_bitmaps(docs, min_chars, min_documents)
    with_bitmaps = left_join_results(wrap_rows(docs, *key_columns()), bitmaps)
    text, bitmap = F.col("row.text"), F.col("keep")
    lines = F.split(null_to_empty(text), "\n")
    deduplicated_text = F.array_join(
        let(lines, lambda doc_lines: _apply_keep_bitmap(doc_lines, bitmap)), "\n"
    )
    n_dropped = F.aggregate(
        F.map_values(bitmap),
        F.lit(0),
        lambda total, mask: total + F.bit_count(F.bitwise_not(mask)),
    )
    updates = {"text": F.when(bitmap.isNull(), text).otherwise(deduplicated_text)}
    if with_counts:
        updates["n_lines"] = F.size(lines).cast("long")
        updates["n_dropped"] = F.zeroifnull(n_dropped).cast("long")
    return unwrap_rows(with_bitmaps, **updates)


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Build the ``keep`` bitmap for each ``doc_id`` and ``version`` that has lines to remove.

    The bitmap maps ``n`` to a mask whose bit ``i`` is set if line ``64 * n + i`` is kept. Masks
    with all bits set are omitted.
    """
    with temporary_tables(docs.sparkSession) as store:
        duplicates = _find_duplicate_lines(
            store(_hash_lines(docs, min_chars)), min_documents
        )
        bit = F.expr(f"shiftleft(1L, position % {_LINES_PER_MASK})")
        mask_index = F.expr(f"int(position DIV {_LINES_PER_MASK})").alias("number")
        masks = duplicates.groupBy(*DOC_KEY, mask_index).agg(
            F.bitwise_not(F.bit_or(bit)).alias("mask")
        )
        entries = F.sort_array(F.collect_list(F.struct("number", "mask")))
        return checkpoint(
            masks.groupBy(*DOC_KEY).agg(F.map_from_entries(entries).alias("keep"))
        )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    # ``lower`` is much faster than ``translate``, but is only equivalent for ASCII lines.
    lowercased = F.when(
        F.octet_length("line") == F.length("line"), F.lower("line")
    ).otherwise(F.translate("line", string.ascii_uppercase, string.ascii_lowercase))
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE))
    )
    return (
        docs.select(*key_columns(), "text")
        .select(*DOC_KEY, F.posexplode(trimmed).alias("position", "line"))
        .filter(F.length("line") >= min_chars)
        .select(fingerprint(lowercased).alias("hash"), *DOC_KEY, "position")
    )


def _find_duplicate_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return the line occurrences to remove."""
    # Salt lines too frequent for one partition, and pre-aggregate their owner and document count.
    hot_lines = lines.join(F.broadcast(find_frequent_keys(lines, "hash")), "hash")
    line_stats = F.struct(F.max("doc_id").alias("owner"), F.count("*").alias("holders"))
    hot_stats = (
        hot_lines.select("hash", "doc_id")
        .distinct()
        .groupBy("hash")
        .agg(line_stats.alias("known"))
    )
    salted = lines.join(F.broadcast(hot_stats), "hash", "left").withColumn(
        "part", F.when(F.isnotnull("known"), F.monotonically_increasing_id())
    )

    doc_id_desc = F.desc_nulls_last("doc_id")
    partitioned = salted.repartitionByRange("hash", "part")
    sorted_lines = partitioned.sortWithinPartitions(
        "hash", "part", doc_id_desc, "position"
    )
    line_window = Window.partitionBy("hash", "part")
    ordered_window = line_window.orderBy(doc_id_desc)
    with_stats = sorted_lines.withColumns(
        {
            "owner": F.coalesce("known.owner", F.first("doc_id").over(ordered_window)),
            "holder": F.dense_rank().over(ordered_window),
        }
    ).withColumn(
        "holders", F.coalesce("known.holders", F.max("holder").over(line_window))
    )
    is_owner = F.col("doc_id").eqNullSafe(F.col("owner"))
    return with_stats.filter((F.col("holders") >= min_documents) & ~is_owner)


def _apply_keep_bitmap(lines: Column, bitmap: Column) -> Column:
    def filter_chunk(mask_index: Column) -> Column:
        chunk = F.slice(lines, mask_index * _LINES_PER_MASK + 1, _LINES_PER_MASK)
        mask = F.coalesce(F.try_element_at(bitmap, mask_index), F.lit(-1))
        return let(
            mask, lambda bits: F.filter(chunk, lambda _, i: F.bit_get(bits, i) == 1)
        )

    last_mask_index = ((F.size(lines) - 1) / _LINES_PER_MASK).cast("int")
    return F.flatten(F.transform(F.sequence(F.lit(0), last_mask_index), filter_chunk))
