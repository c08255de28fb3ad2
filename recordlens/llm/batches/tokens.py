"""Encode texts as token ids using a ``tokenizers`` definition file."""

import codecs
import json
import os
import re
import string
from array import array
from collections.abc import Iterator
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_BYTES_AT_ONCE = 2**24
# Latin letters with an optional leading space: a single pre-token for a byte-level tokenizer.
_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏ]+\z"
# Punctuation that ends a word, excluding characters used in special tokens such as <|end_of_text|>.
_PUNCTUATION = string.punctuation.encode().translate(None, b"<>|/_")
# UTF-8 lead bytes of non-ASCII characters that may be whitespace, keyed by encoded length.
_SPACE_LEAD_BYTES = {2: [0xC2], 3: [0xE1, 0xE2, 0xE3]}


def _build_byte_alphabet() -> str:
    """Map each byte to its vocabulary character: itself if printable, else a code point from 256 up."""
    spare_code_points = count(256)
    is_visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return "".join(
        chr(byte if is_visible[byte] else next(spare_code_points))
        for byte in range(256)
    )


_BYTE_ALPHABET = _build_byte_alphabet()


def resolve_tokenizer_path(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("Name the tokenizer's folder, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


class TokenEncoder:
    """Encodes texts as token ids without truncation, padding or added special tokens.

    The file is read at construction, so executors do not need access to it. A byte-level tokenizer
    never merges across words, so each distinct word in a batch is encoded only once. This produces
    the same ids several times faster.
    """

    def __init__(self, path: str) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self._by_word = _respects_word_boundaries(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text as a uint32 array. A null text yields an empty array."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if not self._by_word:
            yield from (np.array(self._ids(text.as_py()), np.uint32) for text in texts)
            return
        batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _BYTES_AT_ONCE
        for start, end in pairwise(
            [*np.unique(batch_ids, return_index=True)[1], len(texts)]
        ):
            words, word_offsets = _split_at_token_boundaries(texts[start:end])
            dict_encoded = words.dictionary_encode()
            ids_by_word = self._ids_of_words(dict_encoded.dictionary)
            for word_start, word_end in pairwise(word_offsets):
                yield ids_by_word.take(
                    dict_encoded.indices[word_start:word_end]
                ).values.to_numpy()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_words(self, words: pa.Array) -> pa.LargeListArray:
        plain_mask = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        ids = array("I")
        offsets = array("q", [0])
        tokenize = self._tokenizer.model.tokenize
        for word, is_plain in zip(word_bytes, plain_mask):
            if is_plain:
                byte_level_word, _ = codecs.charmap_decode(
                    word, "strict", _BYTE_ALPHABET
                )
                ids.fromlist([token.id for token in tokenize(byte_level_word)])
            else:
                ids.fromlist(self._ids(word.decode()))
            offsets.append(len(ids))
        return pa.LargeListArray.from_arrays(np.asarray(offsets), np.asarray(ids))


def _split_at_token_boundaries(
    texts: pa.LargeStringArray,
) -> tuple[pa.Array, list[int]]:
    """Split texts at guaranteed token boundaries. Return the words and each text's word offset."""
    _, offsets, data = texts.buffers()
    text_offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    data, text_offsets = (
        data[text_offsets[0] : text_offsets[-1]],
        text_offsets - text_offsets[0],
    )
    # Negative indices wrap around, so the trailing spaces also act as padding before the start.
    padded = data.to_pybytes() + b"   "
    byte_values = np.frombuffer(padded, np.uint8)

    def find_positions(characters: bytes) -> np.ndarray:
        flags = padded.translate(bytes(value in characters for value in range(256)))
        return np.flatnonzero(np.frombuffer(flags, bool, len(data)))

    def filter_after_non_space(positions: np.ndarray) -> np.ndarray:
        follows_non_space = byte_values[positions - 1] > ord(" ")
        for length, lead_bytes in _SPACE_LEAD_BYTES.items():
            follows_non_space &= ~np.isin(
                byte_values[positions - length], lead_bytes, kind="sort"
            )
        return positions[follows_non_space]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[
        filter_after_non_space(find_positions(b" \n"))
    ] = True
    punct_positions = find_positions(_PUNCTUATION)
    line_starts = filter_after_non_space(find_positions(b"\n")) + 1
    is_letter = np.array([bytes([value]).isalpha() for value in range(256)])
    is_boundary[punct_positions[is_letter[byte_values[punct_positions - 1]]]] = (
        is_boundary[line_starts[is_letter[byte_values[line_starts]]]]
    ) = True

    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return words, np.searchsorted(boundaries, text_offsets).tolist()


def _respects_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            re.fullmatch(r"<[\w|/]*>", token["content"]) and not token["rstrip"]
            for token in definition["added_tokens"]
        )
    )
