"""Task-local, token-level steps of passage deduplication.

A *span* is a fixed-length sequence of tokens, identified by its start position. Its min-hash is the
minimum hash of its tokens. In the Cartesian tree of those hashes, each node is the minimum of its
subtree, and therefore the min-hash of every span that lies in the subtree and contains the node.
The starts of those spans form one interval, the node's *compact window* (Peng, Wang and Deng,
Near-Duplicate Sequence Search at Scale for Large Language Model Memorization Evaluation, 2023).
"""

from collections.abc import Callable, Sequence

import numpy as np

from recordlens.llm.dedup.shingles import mix_hashes

_LOW_32_MASK = np.uint64(2**32 - 1)
_ROLLING_HASH_BASE = 0xD1342543DE82EF95
_PERMUTE_MULTIPLIER = 0x9E3779B1
_PERMUTE_INVERSE = pow(_PERMUTE_MULTIPLIER, -1, 2**32)


def rehash(tokens: np.ndarray, seed: int) -> np.ndarray:
    """Hash the tokens with the hash function selected by ``seed``."""
    salt = mix_hashes(np.array([seed + 1], np.uint64))
    return mix_hashes(mix_hashes(tokens.view(np.uint64) ^ salt))


def build_compact_windows(
    hashes: np.ndarray, lengths: Sequence[int], span_length: int
) -> np.ndarray:
    """Partition the span starts of a batch of texts into windows that share a min-hash.

    The trees of all texts are built together, level by level, and a node is expanded only if it is
    wide enough for a span. A text of ``n`` tokens has about ``2 * n / span_length`` windows.

    Args:
        hashes: The concatenated token hashes of all texts.
        lengths: The number of tokens in each text.

    Returns:
        An array with one column per window and four rows: the text index, the position of the
        min-hash token in that text, the first span start, and the exclusive end of the span starts.
    """
    lengths = np.asarray(lengths, np.int64)
    offsets = np.cumsum(lengths) - lengths
    positions = (np.arange(len(hashes)) - np.repeat(offsets, lengths)).astype(np.uint64)
    # Each key encodes its position, permuted so that runs of equal tokens still give a shallow tree.
    keys = np.append(
        (hashes & ~_LOW_32_MASK) | (positions * _PERMUTE_MULTIPLIER & _LOW_32_MASK),
        _LOW_32_MASK,
    )

    windows = [np.empty((4, 0), np.int64)]
    nodes = np.stack([np.arange(len(lengths)), np.zeros_like(lengths), lengths])
    while (fits_span := nodes[2] - nodes[1] >= span_length).any():
        text_index, left, right = nodes[:, fits_span]
        bounds = (offsets[text_index] + np.stack([left, right])).ravel(order="F")
        min_pos = (
            np.minimum.reduceat(keys, bounds)[::2] * _PERMUTE_INVERSE & _LOW_32_MASK
        ).astype(np.int64)
        first = np.maximum(left, min_pos - span_length + 1)
        last = np.minimum(min_pos, right - span_length)
        windows.append(np.stack([text_index, min_pos, first, last + 1]))
        nodes = np.stack(
            [[text_index, left, min_pos], [text_index, min_pos + 1, right]], axis=2
        ).reshape(3, -1)
    return np.hstack(windows)


def make_range_hasher(
    tokens: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that hashes any token range ``[start, end)`` in constant time."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(tokens), base, np.uint64))
        for base in (_ROLLING_HASH_BASE, pow(_ROLLING_HASH_BASE, -1, 2**64))
    )
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(mix_hashes(tokens.view(np.uint64)) * powers)
    )
    return lambda starts, ends: (
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    ).view(np.int64)


def find_overlap_intervals(
    starts: np.ndarray, ends: np.ndarray, times: int = 1
) -> np.ndarray:
    """Return the starts and ends of the maximal intervals covered by at least ``times`` inputs."""
    # At least ``times`` intervals are open between sorted start ``i + times - 1`` and end ``i``.
    starts = np.sort(starts)[times - 1 :]
    ends = np.sort(ends)[: len(starts)]
    starts, ends = starts[starts < ends], ends[starts < ends]
    is_gap = np.append(starts, np.iinfo(np.int64).max) > np.append(-1, ends)
    return np.stack([starts[is_gap[:-1]], ends[is_gap[1:]]])
