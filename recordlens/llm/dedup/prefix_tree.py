"""Task-local Jaccard join of two blocks of ordered sets, using a prefix tree.

The build side is stored in a path-compressed trie, which all probe-side sets traverse together. The
overlap along a path is computed once for all the sets below it, and a probe set is pruned from a
subtree as soon as its remaining tokens cannot reach the threshold.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np


@dataclass
class _Node:
    edge: np.ndarray
    longest_rest: int
    least_size: int
    ending_here: list[int] = field(default_factory=list)
    children: list["_Node"] = field(default_factory=list)


class _ProbeBitsets:
    """Probe-side sets stored as bitsets for vectorised comparison with a trie edge."""

    def __init__(self, sets: Sequence[np.ndarray], vocabulary_size: int) -> None:
        self._stride = 64 * (vocabulary_size // 64 + 1)
        self._places = np.concatenate(
            [tokens + i * self._stride for i, tokens in enumerate(sets)]
        )
        self._ends = np.cumsum([len(tokens) for tokens in sets])
        self._bits = _bits(self._places, len(sets) * self._stride // 64).reshape(
            len(sets), -1
        )

    def follow(self, active: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each active set's edge overlap, first shared token and remaining token count."""
        low, high = edge[0] // 64, edge[-1] // 64 + 1
        hits = self._bits[active, low:high] & _bits(edge - 64 * low, high - low)
        word_index = (hits != 0).argmax(axis=1)
        first_word = hits[np.arange(len(active)), word_index]
        first_shared = 64 * (low + word_index) + np.bitwise_count(
            ~first_word & (first_word - 1)
        )
        consumed = np.searchsorted(
            self._places, active * self._stride + edge[-1], side="right"
        )
        return (
            np.bitwise_count(hits).sum(axis=1, dtype=np.int64),
            first_shared,
            self._ends[active] - consumed,
        )


def find_similar_pairs(
    sets: Sequence[np.ndarray],
    sizes: np.ndarray,
    probe_indices: np.ndarray,
    build_indices: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield build-side sets with their similar probe-side sets and each pair's first shared token.

    Args:
        sets: Non-empty arrays of ascending token ids, which should be small integers.
        sizes: The full set sizes, including tokens omitted because no other set contains them.
        probe_indices: Indices of the sets on the probe side of the join.
        build_indices: Indices of the sets on the build side. A set on both sides may match itself.
    """
    probe_bitsets = _ProbeBitsets(
        [sets[i] for i in probe_indices], max(tokens[-1] for tokens in sets) + 1
    )
    probe_sizes = sizes[probe_indices]

    def meets_threshold(overlap: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        return overlap * threshold.denominator >= threshold.numerator * (
            summed_sizes - overlap
        )

    zeros = np.zeros(len(probe_indices), np.int64)
    stack = [
        (
            _build_prefix_tree(sets, sizes, build_indices),
            np.arange(len(probe_indices)),
            zeros,
            zeros,
        )
    ]
    while stack:
        node, active, overlap, first_shared = stack.pop()
        if len(node.edge):
            edge_overlap, first_on_edge, remaining = probe_bitsets.follow(
                active, node.edge
            )
            first_shared, overlap = (
                np.where(overlap > 0, first_shared, first_on_edge),
                overlap + edge_overlap,
            )
            max_overlap = overlap + np.minimum(remaining, node.longest_rest)
            can_match = meets_threshold(
                max_overlap, probe_sizes[active] + node.least_size
            )
            active, overlap, first_shared = (
                active[can_match],
                overlap[can_match],
                first_shared[can_match],
            )
        if len(active):
            for index in node.ending_here:
                is_similar = meets_threshold(
                    overlap, probe_sizes[active] + sizes[index]
                )
                yield index, probe_indices[active[is_similar]], first_shared[is_similar]
            stack += [(child, active, overlap, first_shared) for child in node.children]


def _build_prefix_tree(
    sets: Sequence[np.ndarray], sizes: np.ndarray, indices: np.ndarray
) -> _Node:
    """Build the trie by sorting lexicographically, so each subtree is a contiguous run of sets."""
    order = sorted(indices, key=lambda index: sets[index].astype(">u4").tobytes())
    prefix_lengths = [
        _common_prefix_length(sets[a], sets[b]) for a, b in pairwise(order)
    ]
    lengths = [len(sets[index]) for index in order]

    roots: list[_Node] = []
    stack = [(roots, 0, len(order), 0)]
    while stack:
        siblings, low, high, depth = stack.pop()
        edge_end = min(prefix_lengths[low : high - 1], default=lengths[low])
        node = _Node(
            sets[order[low]][depth:edge_end],
            max(lengths[low:high]) - edge_end,
            sizes[order[low:high]].min(),
        )
        siblings.append(node)
        split_points = [
            i + 1 for i in range(low, high - 1) if prefix_lengths[i] == edge_end
        ]
        for start, stop in pairwise([low, *split_points, high]):
            if lengths[start] == edge_end:
                node.ending_here.append(order[start])
            else:
                stack.append((node.children, start, stop, edge_end))
    return roots[0]


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    min_length = min(len(a), len(b))
    differs = a[:min_length] != b[:min_length]
    return int(differs.argmax()) if differs.any() else min_length


def _bits(positions: np.ndarray, n_words: int) -> np.ndarray:
    flags = np.zeros(64 * n_words, bool)
    flags[positions] = True
    return np.packbits(flags, bitorder="little").view("<u8")
