"""Remove long passages that are exact or near duplicates of a passage in an earlier document.

1. Each text is split into compact windows under several hash functions. The fixed-length spans that
   start in one window share a min-hash, their signature. Only windows whose signature also occurs
   in another document are kept.
2. Each window also has a digest of its tokens. If an earlier document has the same signature and
   digest, the window is an exact duplicate and needs no verification. Exact copies, however many,
   therefore never require rereading their texts.
3. An interval join finds the span starts in each text whose signatures are shared under enough hash
   functions. The windows at those starts are the candidates, and only their texts are read again.
4. Each candidate is verified token by token against the other occurrences of its signature.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordlens.llm.columns import make_arrow_udf, let, rebatch_by_group
from recordlens.llm.dedup.compact_windows import (
    build_compact_windows,
    find_overlap_intervals,
    rehash,
    make_range_hasher,
)
from recordlens.llm.dedup.excerpts import BLANK
from recordlens.llm.dedup.holders import (
    EXCERPTS,
    as_holders,
    excerpt_batch,
    excerpt_type,
    match_holders,
)
from recordlens.llm.dedup.shingles import batch_shingle_hashes, find_word_bounds
from recordlens.llm.documents import (
    DOC_KEY,
    key_columns,
    unwrap_rows,
    left_join_results,
    wrap_rows,
)
from recordlens.operators.joins import join_by_key, mark_possible_matches
from recordlens.operators.sizes import get_shuffle_partitions
from recordlens.sources.scratch import Store, checkpoint, temporary_tables

_INTERVALS_TYPE = "array<struct<start: int, end: int>>"
# ``place`` bit-packs the window start and the offsets from it to the min-hash token and the end.
_WINDOW_SCHEMA = "doc_id long, version long, signature long, digest long, place long"
_INTERVAL_JOIN_SCHEMA = f"""
    doc_id long, version long, copies {_INTERVALS_TYPE}, originals {_INTERVALS_TYPE},
    candidates array<struct<start: int, end: int, at: int, signature: long>>
"""
_PLACES = ("start", "end", "at", "signature")
_FLAGS = ("is_copy", "is_original", "varies")
_NULL_SENTINELS = {"doc_id": -(2**63)}
_HOT_KEYS_PER_PARTITION = 4
_TEXT_BATCH_SIZE = 64


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings that define a duplicate passage and control near-duplicate recall.

    Attributes:
        min_words: Minimum passage length in words.
        shingle_words: Words per shingle used to compare passages. ASCII letters are lowercased.
        threshold: Minimum Jaccard similarity between the shingles of two ``min_words``-word spans.
        hashes: Number of hash functions.
        agreeing: Number of hash functions under which a span must share its min-hash in order to be
            verified. Requiring two of six finds 99.8% of the pairs with a similarity of just 0.8,
            and a passage contains several such pairs.
        holders_per_task: Signatures with more occurrences than this are spread across multiple
            tasks. Does not affect the result.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 6
    agreeing: int = 2
    holders_per_task: int = 1000

    def __post_init__(self) -> None:
        if not (1 <= self.shingle_words <= self.min_words and 0 < self.threshold <= 1):
            raise ValueError(
                "shingle_words must lie in [1, min_words], and threshold in (0, 1]"
            )
        if not (1 <= self.agreeing <= self.hashes and self.min_words <= 500):
            raise ValueError(
                "agreeing must lie in [1, hashes], and min_words be 500 at most"
            )

    @property
    def stretch(self) -> int:
        """The span length: the number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def needed(self) -> int:
        """The minimum number of shingles that two spans must share to reach the threshold."""
        overlaps = range(1, self.stretch + 1)
        return next(n for n in overlaps if n / (2 * self.stretch - n) >= self.threshold)


def remove_repeated_passages(
    docs: DataFrame, rule: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove from each full ``text`` the passages that also occur in a document with a smaller id.

    A sequence of ``min_words`` words shared exactly by several documents is kept in at most one of
    them. Near duplicates are found with a probability determined by ``rule``, and every match is
    verified before removal. A passage is removed together with its trailing whitespace; the rest of
    the text is unchanged.

    Adds two columns of word intervals, each with a zero-based ``start`` and an exclusive ``end``:
    ``removed``, and ``repeated``, which also includes the originals that other documents duplicate.

    Every row is returned. Null, empty and short texts are unchanged. Rows with the same id are
    treated as one document, as are rows with a null id, which sorts lowest. Repetition within a
    document is ignored. Empty input returns no rows. The two added columns overwrite existing
    columns of the same name; all other columns pass through.
    """
    rows = wrap_rows(docs, *key_columns()).fillna(_NULL_SENTINELS)
    with_intervals = left_join_results(rows, _find_repeated_passages(docs, rule))
    empty_intervals = F.array().cast(_INTERVALS_TYPE)
    # Send only the texts that change to the Python UDF.
    affected_text = F.when(F.size("removed") > 0, F.col("row.text").cast("binary"))
    deduplicated_text = make_arrow_udf(_remove_word_intervals, "binary")(
        affected_text, "removed"
    ).cast("string")
    return unwrap_rows(
        with_intervals,
        text=F.coalesce(deduplicated_text, "row.text"),
        removed=F.coalesce("removed", empty_intervals),
        repeated=F.coalesce("repeated", empty_intervals),
    )


def _find_repeated_passages(docs: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    """Return the ``removed`` and ``repeated`` intervals per affected ``doc_id`` and ``version``."""
    text_bytes = F.col("text").cast("binary").alias("text")
    texts = docs.select(*key_columns(), text_bytes).fillna(_NULL_SENTINELS)
    with temporary_tables(docs.sparkSession) as store:
        with temporary_tables(docs.sparkSession) as window_store:
            windows = window_store(
                texts.mapInArrow(partial(_generate_windows, rule=rule), _WINDOW_SCHEMA)
            )
            shared_windows = _find_shared_windows(
                windows, rule.holders_per_task, window_store
            )
            by_text = shared_windows.repartition(*DOC_KEY).sortWithinPartitions(DOC_KEY)
            joined = store(
                by_text.mapInArrow(
                    partial(_interval_join, rule=rule), _INTERVAL_JOIN_SCHEMA
                )
            )

        candidates = joined.filter(F.size("candidates") > 0).select(
            *DOC_KEY, "candidates"
        )
        prefiltered_texts = mark_possible_matches(
            texts, candidates, DOC_KEY, "is_likely"
        ).filter("is_likely")
        # Force a sort-merge join: the arrays are far larger in memory than on disk, so a broadcast
        # is unsafe.
        candidate_texts = join_by_key(
            prefiltered_texts, candidates.hint("merge"), DOC_KEY
        )
        excerpts = store(
            candidate_texts.mapInArrow(partial(_extract_excerpts, rule=rule), EXCERPTS)
        )
        near_matches = match_holders(
            excerpts, rule.stretch, rule.needed, rule.holders_per_task, store
        )

        copies = joined.select(*DOC_KEY, F.inline("copies"), F.lit(True))
        originals = joined.select(*DOC_KEY, F.inline("originals"), F.lit(False))
        exact_matches = copies.union(originals).withColumn(
            "end", F.col("end") + (rule.stretch - 1)
        )
        return checkpoint(
            _merge_matches_by_document(near_matches.union(exact_matches), rule)
        )


def covered_intervals(intervals: Column, times: int = 1) -> Column:
    """Return the maximal intervals covered by at least ``times`` of the input intervals."""

    def find_covered_segments(inputs: Column) -> Column:
        # At least ``times`` intervals are open between sorted start ``i + times - 1`` and end ``i``.
        starts = F.slice(F.sort_array(inputs.start), times, F.size(inputs))
        segments = F.zip_with(starts, F.sort_array(inputs.end), _make_interval)
        return F.filter(segments, lambda segment: segment.start < segment.end)

    def merge_segments(segments: Column) -> Column:
        def has_gap(end: Column, start: Column) -> Column:
            return F.coalesce(end < start, F.lit(True))

        first_segments = F.filter(
            segments,
            lambda segment, i: has_gap(F.get(segments, i - 1).end, segment.start),
        )
        last_segments = F.filter(
            segments,
            lambda segment, i: has_gap(segment.end, F.get(segments, i + 1).start),
        )
        return F.zip_with(first_segments.start, last_segments.end, _make_interval)

    return let(let(intervals, find_covered_segments), merge_segments)


def _make_interval(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _tokenise_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield small chunks of rows with their concatenated tokens and per-text token offsets."""
    for batch in batches:
        for chunk in pa.table(batch).to_batches(_TEXT_BATCH_SIZE):
            yield chunk, *batch_shingle_hashes(
                chunk["text"].fill_null(b"").to_pylist(), shingle_words
            )


def _generate_windows(
    batches: Iterator[pa.RecordBatch], rule: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    for chunk, tokens, offsets in _tokenise_batches(batches, rule.shingle_words):
        hash_range = make_range_hasher(tokens)
        for seed in range(rule.hashes):
            hashes = rehash(tokens, seed)
            text_index, min_pos, start, end = build_compact_windows(
                hashes, np.diff(offsets), rule.stretch
            )
            yield pa.record_batch(
                {
                    **{name: chunk[name].take(text_index) for name in DOC_KEY},
                    "signature": hashes[offsets[text_index] + min_pos].view(np.int64),
                    "digest": hash_range(
                        offsets[text_index] + start,
                        offsets[text_index] + end + rule.stretch - 1,
                    ),
                    "place": start << 32 | (min_pos - start) << 16 | end - start,
                }
            )


def _find_shared_windows(
    windows: DataFrame, hot_key_threshold: int, store: Store
) -> DataFrame:
    """Return the windows whose signature occurs in multiple documents.

    Occurrences are aggregated rather than joined pairwise. ``is_copy`` marks a window that occurs
    exactly in an earlier document, and ``is_original`` one that occurs exactly only in later ones.
    ``varies`` marks a non-copy whose signature also occurs elsewhere with different tokens.
    """
    variant_aggs = {"first": F.min("doc_id"), "last": F.max("doc_id")}
    signature_aggs = {
        "least": F.min("first"),
        "newest": F.max("first"),
        "greatest": F.max("last"),
    }

    def aggregate_by(
        df: DataFrame, keys: list[str], aggs: dict[str, Column]
    ) -> DataFrame:
        aliased = [column.alias(name) for name, column in aggs.items()]
        return df.groupBy(keys).agg(F.sum("count").alias("count"), *aliased)

    def select_hot_keys(df: DataFrame) -> DataFrame:
        hot_keys = df.filter(F.col("count") > hot_key_threshold).orderBy(
            F.desc("count")
        )
        return hot_keys.limit(
            _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(df)
        ).drop("count")

    # Pre-aggregate keys that are too frequent for one task, then salt their rows to avoid skew.
    counts = store(windows.groupBy("signature").count().filter("count > 1"))
    hot_signatures = ", ".join(
        f"{row.signature}L" for row in select_hot_keys(counts).collect()
    )
    hot_windows = windows.filter(
        f"signature IN ({hot_signatures or 'NULL'})"
    ).withColumn("count", F.lit(1))
    variants = store(aggregate_by(hot_windows, ["signature", "digest"], variant_aggs))
    salt = F.when(
        F.isnotnull("first"), F.xxhash64(F.spark_partition_id(), "doc_id", "place")
    )
    rows = (
        mark_possible_matches(windows, counts, ["signature"], "is_likely")
        .filter("is_likely")
        .join(
            F.broadcast(aggregate_by(variants, ["signature"], signature_aggs)),
            "signature",
            "left",
        )
        .join(F.broadcast(select_hot_keys(variants)), ["signature", "digest"], "left")
        .withColumn("part", salt.when(F.isnotnull("least"), F.col("digest")))
        .repartition("signature", "part")
    )
    for extra_keys, aggs in ((["digest"], variant_aggs), ([], signature_aggs)):
        window_spec = Window.partitionBy("signature", "part", *extra_keys)
        rows = rows.withColumns(
            {name: F.coalesce(name, c.over(window_spec)) for name, c in aggs.items()}
        )
    return rows.filter("least < greatest").selectExpr(
        *DOC_KEY,
        "signature",
        "place",
        "first < doc_id AS is_copy",
        "first = doc_id AND doc_id < last AS is_original",
        "first = doc_id AND least < newest AS varies",
    )


def _interval_join(
    batches: Iterator[pa.RecordBatch], rule: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each document's span starts for exact ``copies``, ``originals`` and ``candidates``.

    Candidates are the windows flagged ``varies``, clipped to the starts that are covered by enough
    windows and are not exact copies.
    """
    for windows, text_index in rebatch_by_group(batches, DOC_KEY):
        # Offset each text into its own integer range so that a single sweep handles all of them.
        packed = windows["place"].to_numpy()
        start = text_index << 32 | packed >> 32
        min_pos, end = start + (packed >> 16 & 0xFFFF), start + (packed & 0xFFFF)
        is_copy, is_original, has_variants = (
            np.array(windows[name]) for name in _FLAGS
        )
        copies, originals = (
            find_overlap_intervals(start[mask], end[mask])
            for mask in (is_copy, is_original)
        )
        between_copies = np.append(0, copies[1]), np.append(copies[0], end.max())
        covered = find_overlap_intervals(start, end, rule.agreeing)
        eligible_starts, eligible_ends = find_overlap_intervals(
            *np.hstack([covered, between_copies]), times=2
        )

        first = np.searchsorted(eligible_ends, start, "right")
        stop = np.searchsorted(eligible_starts, end)
        selected = np.flatnonzero(has_variants & (first < stop))
        clipped_start = np.maximum(start[selected], eligible_starts[first[selected]])
        clipped_end = np.minimum(end[selected], eligible_ends[stop[selected] - 1])
        extra_fields = {
            "at": min_pos[selected].astype("i4"),
            "signature": windows["signature"].take(selected),
        }
        keys = windows.select(DOC_KEY).filter(np.diff(text_index, prepend=-1) > 0)
        group_by_text = partial(_group_intervals_by_text, texts=len(keys))
        lists = (
            group_by_text(*copies),
            group_by_text(*originals),
            group_by_text(clipped_start, clipped_end, **extra_fields),
        )
        yield pa.record_batch(
            [*keys.columns, *lists], [*DOC_KEY, "copies", "originals", "candidates"]
        )


def _group_intervals_by_text(
    start: np.ndarray, end: np.ndarray, texts: int, **more: pa.Array
) -> pa.Array:
    fields = {"start": start.astype(np.int32), "end": end.astype(np.int32), **more}
    items = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(start >> 32, np.arange(texts + 1)), items
    )


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], rule: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the excerpt around each candidate's min-hash token."""
    for chunk, tokens, offsets in _tokenise_batches(batches, rule.shingle_words):
        candidates = chunk["candidates"].flatten()
        text_index = np.repeat(
            np.arange(len(chunk)), chunk["candidates"].value_lengths()
        )
        start, end, min_pos, signatures = (
            candidates.field(name).to_numpy() for name in _PLACES
        )
        positions = min_pos[:, None] + np.arange(1 - rule.stretch, rule.stretch)
        in_bounds = (positions >= 0) & (positions < np.diff(offsets)[text_index, None])
        truncated_tokens = np.maximum((tokens >> 32).astype(np.uint32), BLANK + 1)
        context_tokens = truncated_tokens.take(
            offsets[text_index, None] + positions, mode="clip"
        )
        excerpts = np.empty(len(text_index), excerpt_type(rule.stretch))
        excerpts["holder"] = as_holders(chunk["doc_id"].to_numpy())[text_index]
        excerpts["version"] = chunk["version"].to_numpy()[text_index]
        excerpts["at"] = positions[:, 0]
        excerpts["low"], excerpts["high"] = (
            start - positions[:, 0],
            end - positions[:, 0],
        )
        excerpts["tokens"] = np.where(in_bounds, context_tokens, BLANK)
        yield excerpt_batch(signatures, excerpts)


def _merge_matches_by_document(
    matches: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Merge each document's duplicate and original matches into maximal word intervals."""
    start = F.col("start")
    end = F.col("end") + (rule.shingle_words - 1)
    word_interval = _make_interval(start.cast("int"), end.cast("int"))

    def collect_passages(intervals: Column) -> Column:
        merged = covered_intervals(F.collect_set(intervals))
        return F.filter(
            merged, lambda interval: interval.end - interval.start >= rule.min_words
        )

    return (
        matches.groupBy(*DOC_KEY)
        .agg(
            collect_passages(F.when(F.col("goes"), word_interval)).alias("removed"),
            collect_passages(word_interval).alias("repeated"),
        )
        .filter(F.size("repeated") > 0)
    )


def _remove_word_intervals(
    text: bytes | None, intervals: list[dict] | None
) -> bytes | None:
    if text is None:
        return None
    word_starts = np.append(find_word_bounds(b" " + text + b" ")[0] - 1, len(text))
    cut_points = [
        0,
        *word_starts[
            [interval[bound] for interval in intervals for bound in ("start", "end")]
        ],
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(cut_points[::2], cut_points[1::2])
    )
