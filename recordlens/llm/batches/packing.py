"""Pack tokenised documents into fixed-length training sequences.

Documents longer than the window are first split into chunks. Only the histogram of chunk lengths
is collected to the driver, where it determines the packing strategies and their repeat counts. One
distributed sort then numbers the chunks by length, and each row number maps to a sequence.

Some histograms cannot be packed tightly, e.g. when texts of just over half a window dominate. The
chunks of the most padded sequences can then be *repacked*: concatenated into a single token stream
that is split at window boundaries.
"""

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordlens.llm.batches.recipes import (
    PackingStrategy,
    plan_packing_strategies,
    select_sequences_to_repack,
)
from recordlens.llm.batches.tokens import TokenEncoder
from recordlens.llm.columns import make_arrow_udf
from recordlens.llm.documents import (
    DOC_KEY,
    key_columns,
    prefilter_texts,
    unwrap_rows,
    wrap_rows,
)
from recordlens.operators.joins import join_by_key
from recordlens.operators.ordering import add_row_number
from recordlens.sources.scratch import checkpoint, temporary_tables

_CHUNK_SCHEMA = (
    "doc_id long, version long, start long, length long, doc_tokens long, ids binary"
)
_MANIFEST = [
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
]
_BYTES_PER_ID = 4
_CHUNK_BATCH_SIZE = 1024
# Maximum number of length buckets (levels). Larger windows round lengths up to multi-token buckets.
_MAX_LEVELS = 1024


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, window: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and split into chunks of up to ``window`` ids.

    A null or empty text yields only the end id. Every row is treated as a document, including
    duplicates and rows with a null id. Extra columns are ignored, and empty input yields no chunks.

    Returns:
        One row per chunk with ``doc_id``, ``version``, its ``start`` offset within the document's
        ``doc_tokens`` ids, its ``length``, and its ``ids`` as little-endian uint32 values.
    """
    encode = TokenEncoder(tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for *key, text_ids in zip(
            *[batch[name].to_pylist() for name in DOC_KEY], encode(batch["text"])
        ):
            ids = np.append(text_ids, np.uint32(end_id)).astype("<u4", copy=False)
            for start in range(0, len(ids), window):
                chunk_ids = ids[start : start + window]
                yield *key, start, len(chunk_ids), len(ids), chunk_ids.tobytes()

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chain.from_iterable(map(chunk_batch, batches))
        while rows := list(islice(chunks, _CHUNK_BATCH_SIZE)):
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return docs.select(*key_columns(), F.col("text").alias("text")).mapInArrow(
        chunk_partition, _CHUNK_SCHEMA
    )


def pack_chunks(
    chunks: DataFrame, window: int = 1024, max_padding: float | None = None
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Each chunk must have a ``length`` between 1 and ``window``. Existing ``sequence_id`` and
    ``offset`` columns are overwritten, and all others pass through. The result is independent of
    row order and partitioning. Duplicates are packed separately; empty input yields no sequences.

    Args:
        max_padding: If omitted, chunks are never split. Otherwise, chunks are split in two as
            needed to reduce padding to this fraction, or to less than one window. Both parts have
            the added ``is_cut`` column set, and their ``length``, ``start`` and ``ids`` updated
            where those columns exist. For windows over 1,024 tokens, each chunk may add up to
            another thousandth of the window in padding.
    """
    if max_padding is not None and not 0 <= max_padding < 1:
        raise ValueError("max_padding must lie in [0, 1)")
    tokens_per_level = math.ceil(window / _MAX_LEVELS)
    num_levels = window // tokens_per_level
    level = F.least(F.ceil(F.col("length") / tokens_per_level), F.lit(num_levels)).cast(
        "int"
    )
    validated_level = F.when(F.col("length").between(1, window), level).otherwise(
        F.raise_error(f"The length of a piece must lie in [1, {window}]")
    )
    with temporary_tables(chunks.sparkSession) as materialize:
        # This id only breaks ties between identical chunks, so their order cannot affect the result.
        tiebreak = F.monotonically_increasing_id().alias("tiebreak")
        materialized = materialize(
            wrap_rows(chunks, validated_level.alias("level"), tiebreak)
        )
        histogram = np.zeros(num_levels + 1, np.int64)
        for chunk_level, count in materialized.groupBy("level").count().collect():
            histogram[chunk_level] = count
        row_hash = F.xxhash64(F.to_json("row"))
        numbered = add_row_number(
            materialized, ["level", row_hash, "tiebreak"], "number"
        )

    plan = plan_packing_strategies(histogram)
    to_repack = (
        Counter()
        if max_padding is None
        else select_sequences_to_repack(plan, num_levels, max_padding)
    )
    # Safe to broadcast: there are only a few slots per level, regardless of the number of chunks.
    slots = F.broadcast(
        chunks.sparkSession.createDataFrame(_slots(plan - to_repack, to_repack))
    )
    assigned = numbered.join(slots, "level").where(
        "number >= first_number AND number < next_number"
    )
    parts = assigned.select(
        "row", "number", F.inline(_parts(num_levels, tokens_per_level))
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("number"))
    offset = F.sum("size").over(sequence_window) - F.col("size")
    split_columns = {} if max_padding is None else _split_chunk_columns(chunks.columns)
    return unwrap_rows(parts, "sequence_id", offset=offset, **split_columns)


def build_packing_manifest(
    docs: DataFrame, tokenizer_path: str, window: int = 1024, max_padding: float = 0.01
) -> DataFrame:
    """Return the sequence and offset of every document chunk, with a checksum instead of its ids.

    Equivalent to ``tokenize_and_chunk`` followed by ``pack_chunks``, including edge cases, but token
    ids are never stored or sorted. Only documents with a chunk split by packing are re-tokenised.
    """
    chunks = tokenize_and_chunk(docs, tokenizer_path, window)
    checksummed = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    packed = checkpoint(pack_chunks(checksummed, window, max_padding))
    unsplit = packed.where("NOT is_cut").select(_MANIFEST)
    split_parts = packed.where("is_cut")
    if split_parts.isEmpty():
        return unsplit
    # Only a document's last chunk can be split, because every other chunk fills a whole sequence.
    retokenized = tokenize_and_chunk(
        prefilter_texts(split_parts, docs), tokenizer_path, window
    )
    last_chunks = retokenized.where("start + length = doc_tokens").select(
        *DOC_KEY, "ids"
    )
    checksum = F.crc32(
        _slice_token_ids(F.col("ids"), F.col("start") % window, F.col("length"))
    )
    recomputed = join_by_key(
        split_parts, last_chunks, DOC_KEY, nulls_match=True
    ).withColumn("ids_crc32", checksum)
    return unsplit.union(recomputed.select(_MANIFEST))


def assemble_sequences(
    packed: DataFrame,
    window: int = 1024,
    pad_id: int = 0,
    pad_powers_of_two: bool = True,
) -> DataFrame:
    """Concatenate the ``ids`` of packed chunks into padded training sequences.

    If ``pad_powers_of_two`` is false, sequences whose length is a power of two are not padded.

    Returns:
        One row per ``sequence_id`` with ``input_ids`` padded to ``window``, and the ordered
        ``lengths`` of its chunks for building attention masks.
    """

    def concat_and_pad(parts: list[bytes]) -> np.ndarray:
        ids = np.frombuffer(b"".join(parts), "<u4").astype(np.int32)
        should_pad = pad_powers_of_two or len(ids).bit_count() > 1
        return np.pad(
            ids, (0, should_pad * (window - len(ids))), constant_values=pad_id
        )

    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            make_arrow_udf(concat_and_pad, "array<int>")("pieces.ids").alias(
                "input_ids"
            ),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _slots(
    plan: Counter[PackingStrategy], to_repack: Counter[PackingStrategy]
) -> pa.Table:
    """Build a lookup table of the chunk row number range assigned to each strategy and level.

    Repacked sequences come last. They have one range per level, whose offset in the concatenated
    stream is ``ribbon_place``.
    """
    ranges, num_sequences = [], 0
    for strategy, repeats in sorted(plan.items()):
        ranges += [
            (level, num_sequences, repeats, per_sequence, -1)
            for level, per_sequence in Counter(strategy).items()
        ]
        num_sequences += repeats
    repack_counts, stream_length = Counter(), 0
    for strategy, repeats in to_repack.items():
        for level in strategy:
            repack_counts[level] += repeats
    for level, count in sorted(repack_counts.items()):
        ranges.append((level, num_sequences, count, 1, stream_length))
        stream_length += level * count
    level, first_sequence, repeats, per_sequence, stream_offset = (
        np.array(sorted(ranges), np.int64).reshape(-1, 5).T
    )
    next_number = np.cumsum(repeats * per_sequence) + 1
    return pa.table(
        {
            "level": level.astype(np.int32),
            "first_number": next_number - repeats * per_sequence,
            "next_number": next_number,
            "first_sequence": first_sequence,
            "repeats": repeats,
            "ribbon_place": pa.array(stream_offset, mask=stream_offset < 0),
        }
    )


def _parts(num_levels: int, tokens_per_level: int) -> Column:
    """Return a chunk's parts: each assigns ``size`` ids, from offset ``skipped``, to a ``sequence_id``."""

    def make_part(sequence_id: Column, start: Column, size: Column) -> Column:
        return F.struct(
            sequence_id.alias("sequence_id"), start.alias("skipped"), size.alias("size")
        )

    index_in_slot = F.col("number") - F.col("first_number")
    length = F.col("row.length")
    stream_offset = F.col("ribbon_place") + index_in_slot * F.col("level")
    window_index = F.call_function("div", stream_offset, F.lit(num_levels))
    sequence_id = F.col("first_sequence") + F.coalesce(
        window_index, index_in_slot % F.col("repeats")
    )
    capacity = (num_levels - stream_offset % num_levels) * tokens_per_level
    split_parts = F.array(
        make_part(sequence_id, F.lit(0), capacity),
        make_part(sequence_id + 1, capacity, length - capacity),
    )
    return F.when(capacity < length, split_parts).otherwise(
        F.array(make_part(sequence_id, F.lit(0), length))
    )


def _split_chunk_columns(input_columns: list[str]) -> dict[str, Column]:
    part_start, size = F.col("skipped"), F.col("size")
    updates = {
        "length": size,
        "start": F.col("row.start") + part_start,
        "ids": _slice_token_ids(F.col("row.ids"), part_start, size),
    }
    applicable_updates = {
        name: value for name, value in updates.items() if name in input_columns
    }
    return applicable_updates | {"is_cut": size < F.col("row.length")}


def _slice_token_ids(ids: Column, start: Column, size: Column) -> Column:
    return F.substring(
        ids, (start * _BYTES_PER_ID + 1).cast("int"), (size * _BYTES_PER_ID).cast("int")
    )
