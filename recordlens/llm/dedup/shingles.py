"""Hashing of word shingles (word n-grams)."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_VECTORIZED_LENGTH = 32


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit integers."""
    hashes = (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER
    return hashes ^ (hashes >> 29)


def shingle_hashes(text: bytes | None, width: int) -> np.ndarray:
    """Return a signed 64-bit hash for each ``width``-word shingle of a UTF-8 text, in order.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields a single shingle,
    and a text with no words yields none.
    """
    words = (text or b"").lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = word_hashes
    for offset in range(1, min(width, len(words))):
        hashes = mix_hashes(hashes[:-1]) + word_hashes[offset:]
    return hashes.view(np.int64)


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Return the distinct shingle hashes of a text in ascending order."""
    hashes = np.sort(shingle_hashes(text, width))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def find_word_bounds(text: bytes) -> np.ndarray:
    """Return the start and end offsets of each word. The text must begin and end with a space."""
    data = np.frombuffer(text, np.uint8)
    is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    return (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T


def batch_shingle_hashes(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of a batch of texts, and each text's offsets.

    Tokenisation matches ``shingle_hashes``, but hashing is vectorised over eight-byte chunks, which
    is several times faster and produces different hash values. A text with fewer than ``width``
    words yields no shingles.
    """
    buffer = b" ".join([b"", *texts, b" " * 8]).lower()
    starts, ends = find_word_bounds(buffer)
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)

    def read_chunks(positions: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each position, encoding the length of shorter chunks."""
        padding = np.maximum(positions + 8 - limits, 0).view(np.uint64)
        return uint64_view[positions] << 8 * padding | padding

    word_hashes = mix_hashes(read_chunks(starts, ends))
    pending = np.flatnonzero(ends - starts > 8)
    for byte_offset in range(8, _MAX_VECTORIZED_LENGTH, 8):
        chunks = read_chunks(starts[pending] + byte_offset, ends[pending])
        word_hashes[pending] = mix_hashes(
            mix_hashes(word_hashes[pending] + _HASH_MULTIPLIER) ^ chunks
        )
        pending = pending[ends[pending] - starts[pending] > byte_offset + 8]
    for index in pending:
        word_hashes[index] = xxh3_64_intdigest(buffer[starts[index] : ends[index]])

    hashes = word_hashes
    for offset in range(1, width):
        hashes = mix_hashes(hashes[:-1]) + word_hashes[offset:]
    word_offsets = np.searchsorted(
        starts, np.cumsum([0, *[len(text) + 1 for text in texts]])
    )
    per_text = [
        hashes[low : max(low, high - width + 1)] for low, high in pairwise(word_offsets)
    ]
    return np.concatenate(per_text).view(np.int64), np.cumsum([0, *map(len, per_text)])
