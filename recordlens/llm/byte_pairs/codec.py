"""Encode texts as token ids and decode them, using map-only transformations.

A regex splits each text into pre-tokens, which are encoded in two tiers. A minimal perfect hash
resolves pre-tokens that are already in the vocabulary; the rest go through BPE merging. Each
distinct pre-token in a batch is looked up once. No shuffle is needed, and only the fixed-size
vocabulary is sent to the executors.
"""

import base64
from collections.abc import Callable, Mapping
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from recordlens.llm.byte_pairs.merges import NO_TOKEN, MergeRules
from recordlens.llm.byte_pairs.perfect_hash import PerfectHash
from recordlens.llm.byte_pairs.repertoire import pretokenize
from recordlens.llm.columns import null_to_empty

# English contractions; runs of letters, digits or symbols with an optional leading space; whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_BATCH_ITEMS = 2**22


class BytePairCodec:
    """A BPE encoder and decoder in which a token's rank is both its id and its merge priority.

    Args:
        ranks: Mapping from token bytes to a unique rank. Must include all 256 single bytes.
        pattern: Pre-tokenisation pattern for the ``regex`` module, without capturing groups.
            Letter and number classes follow Unicode 16.0.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        single_bytes = [bytes([value]) for value in range(256)]
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._pattern = regex.compile(pattern)
        if (
            not ranks.keys() >= set(single_bytes)
            or len(tokens_by_rank) < len(ranks)
            or min(tokens_by_rank) < 0
        ):
            raise ValueError(
                "A vocabulary needs all single bytes, and different ranks from 0 up"
            )
        if self._pattern.groups:
            raise ValueError("The split pattern must have no capturing group")
        self._spellings = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._byte_ids = np.array([ranks[byte] for byte in single_bytes], np.int32)
        hashes = np.fromiter(map(xxh3_64_intdigest, ranks), np.uint64)
        self._slots = PerfectHash(hashes)
        self._slot_ids = np.fromiter(ranks.values(), np.int32)[
            np.argsort(self._slots(hashes))
        ]
        self._rules = MergeRules(ranks)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a file with one Base64 token and its rank per line. Executors do not need the file."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text. Texts must not be null."""
        texts = texts.cast(pa.binary())
        chunk_batches = map(self._chunks, _split_batch(texts, pc.binary_length(texts)))
        return pa.concat_arrays(
            [
                _encode_deduplicated(batch, self._encode_chunks)
                for batch in chunk_batches
            ]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes. A null list, or one with an unknown id, yields null."""
        return pa.concat_arrays(
            list(map(self._spell, _split_batch(ids, pc.list_value_length(ids))))
        )

    def _spell(self, ids: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        flat_ids = pc.list_flatten(ids)
        is_in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        token_bytes = self._spellings.take(pc.if_else(is_in_range, flat_ids, None))
        token_lists = pa.ListArray.from_arrays(
            _lengths_to_offsets(lengths), token_bytes, mask=ids.is_null()
        )
        return pc.binary_join(token_lists, b"")

    def _chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split texts into roughly word-sized chunks that can be deduplicated before regex matching.

        With the default pattern, a pre-token starts at every space next to a visible ASCII character.
        """
        data, offsets = _flatten_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._pattern.pattern == SPLIT_PATTERN:
            is_visible = (data > ord(" ")) & (data <= ord("~"))
            has_visible_neighbor = is_visible[:-2] | is_visible[2:] & ~is_boundary[2:-1]
            is_boundary[1:-2] |= (data[1:-1] == ord(" ")) & has_visible_neighbor
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(pa.string(), len(boundaries) - 1, buffers)
        return pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), chunks)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        pretokenized = pretokenize(chunks.to_numpy(zero_copy_only=False), self._pattern)
        pre_tokens, counts = [], []
        for chunk_pre_tokens in pretokenized:
            pre_tokens += chunk_pre_tokens
            counts.append(len(chunk_pre_tokens))
        pre_token_lists = pa.ListArray.from_arrays(
            _lengths_to_offsets(counts), pa.array(pre_tokens, pa.binary())
        )
        return _encode_deduplicated(pre_token_lists, self._encode_pre_tokens)

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        hashes = map(xxh3_64_intdigest, pre_tokens.to_numpy(zero_copy_only=False))
        candidate_ids = self._slot_ids[self._slots(np.fromiter(hashes, np.uint64))]
        data, offsets = _flatten_binary(pre_tokens)
        starts, lengths = offsets[:-1], np.diff(offsets)
        in_vocab = np.array(
            pc.equal(self._spellings.take(candidate_ids), pre_tokens)
        ) & (lengths > 0)

        ids = np.where(np.repeat(in_vocab, lengths), NO_TOKEN, self._byte_ids[data])
        ids[starts[in_vocab]] = candidate_ids[in_vocab]
        self._rules.merge(ids, starts[~in_vocab], lengths[~in_vocab])
        has_token = ids != NO_TOKEN
        return pa.ListArray.from_arrays(
            _lengths_to_offsets(has_token)[offsets], ids[has_token]
        )


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a ``token_ids`` column with the token ids of each ``text``, without truncation.

    No special tokens are added, and any that appear in a text are encoded as ordinary text. A null
    or empty text yields an empty array. Rows are encoded independently, so duplicates are preserved
    and empty input yields empty output. An existing ``token_ids`` column is overwritten, and all
    others pass through.
    """

    def encode(texts: pa.Array) -> pa.Array:
        return codec.encode(texts)

    # Mark as nondeterministic so Spark does not re-encode a text for each Python step using its ids.
    encode_udf = F.arrow_udf(encode, "array<int>").asNondeterministic()
    return docs.withColumn("token_ids", encode_udf(null_to_empty("text")))


def decode_ids(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a ``decoded`` column with the bytes that ``token_ids`` decode to.

    The output is binary because a slice of token ids may end mid-character. An empty array yields
    empty bytes. A null array, or one with a null or unknown id, yields null. Duplicates are
    preserved, and empty input yields empty output. An existing ``decoded`` column is overwritten,
    and all others pass through.
    """

    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return df.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))


def _split_batch(values: pa.Array, lengths: pa.Array) -> list[pa.Array]:
    """Split a batch into sub-batches to keep intermediate arrays small."""
    batch_ids = np.cumsum(lengths.fill_null(0).to_numpy()) // _MAX_BATCH_ITEMS
    bounds = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(values)]
    return [values[start:end] for start, end in pairwise(bounds)]


def _encode_deduplicated(
    lists: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct list element once, then concatenate the ids for each list."""
    dict_encoded = lists.values.dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(lists.offsets), ids.values)


def _flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets of its values."""
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(values)], values), b""
    )[0].as_py()
    return np.frombuffer(concatenated, np.uint8), _lengths_to_offsets(
        pc.binary_length(values).to_numpy()
    )


def _lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.append(0, np.cumsum(lengths, dtype=np.int64))
