"""Apply BPE merges to pre-tokens that are not in the vocabulary.

A pre-token is stored as a linked list of parts, initially one per byte. A heap holds every adjacent
pair that forms a token. The lowest-ranked pair is merged, leftmost first on ties, until none
remain. A pre-token of ``n`` bytes therefore takes ``O(n log n)`` time.
"""

import heapq
from collections.abc import Mapping
from functools import cached_property

import numpy as np

from recordlens.llm.byte_pairs.perfect_hash import PerfectHash

# Sentinel for a part that was merged into its left neighbour, and for a pair with no merge rule.
NO_TOKEN = 2**31 - 1

_LEAF_COUNTS = (4, 8, 16, 32, 64, 128)
_MAX_BATCH_LEAVES = 2**16


class MergeRules:
    """Maps each mergeable pair of tokens to the merged token's rank, which is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        rules = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array([(NO_TOKEN,) * 3, *rules], np.int64).T
        keys = _pack_pair_keys(left, right)
        self._slots = PerfectHash(keys)
        slot_order = np.argsort(self._slots(keys))
        self._keys = keys[slot_order]
        self._merged = merged[slot_order]

    def merge(self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Apply merges in place to the pre-tokens of ``ids`` given by ``starts`` and ``lengths``."""
        length_buckets = np.searchsorted(_LEAF_COUNTS, lengths, side="right")
        for bucket, num_leaves in enumerate(_LEAF_COUNTS):
            indices = np.flatnonzero(length_buckets == bucket)
            batch_size = _MAX_BATCH_LEAVES // num_leaves
            for batch in np.split(indices, range(batch_size, len(indices), batch_size)):
                is_part = np.arange(num_leaves) < lengths[batch, None]
                positions = (starts[batch, None] + np.arange(num_leaves))[is_part]
                parts = np.full(is_part.shape, NO_TOKEN)
                parts[is_part] = ids[positions]
                ids[positions] = self._merge_in_step(parts)[is_part]
        is_long = length_buckets == len(_LEAF_COUNTS)
        for start, end in zip(starts[is_long], (starts + lengths)[is_long]):
            ids[start:end] = self._merge_alone(ids[start:end].tolist())

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pack_pair_keys(left, right)
        slots = self._slots(keys)
        return np.where(self._keys[slots] == keys, self._merged[slots], NO_TOKEN)

    def _merge_in_step(self, parts: np.ndarray) -> np.ndarray:
        """Merge a batch of short pre-tokens, one per row. Each row must end in ``NO_TOKEN``.

        A row's parts form a circular linked list. Its heap is a tournament tree with a leaf for the
        pair starting at each position and the minimum of two children in every other node, so
        updates can be vectorised across rows.
        """
        num_rows, num_leaves = parts.shape
        ids = parts.flatten()
        grid = np.arange(parts.size).reshape(parts.shape)
        prev_pos, next_pos = (np.roll(grid, shift, axis=1).ravel() for shift in (1, -1))

        def make_entries(positions: np.ndarray) -> np.ndarray:
            return (
                self._ranks(ids[positions], ids[next_pos[positions]]) << 32 | positions
            )

        levels = [make_entries(grid.ravel())]
        while len(levels[-1]) > num_rows:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        roots, sentinel = levels[-1], NO_TOKEN << 32
        while len(min_entries := roots[roots < sentinel]):
            left = min_entries & (2**32 - 1)
            right = next_pos[left]
            ids[left], ids[right] = min_entries >> 32, NO_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            stale = np.append(prev_pos[left], left)
            levels[0][stale], levels[0][right] = make_entries(stale), sentinel
            changed = np.append(stale, right)
            for children, parents in zip(levels, levels[1:]):
                parents[changed >> 1] = np.minimum(
                    children[changed], children[changed ^ 1]
                )
                changed >>= 1
        return ids.reshape(parts.shape)

    def _merge_alone(self, parts: list[int]) -> list[int]:
        """Merge a single long pre-token. Stale heap entries are discarded lazily when popped."""
        ids = [NO_TOKEN, *parts, NO_TOKEN]
        get_rank = self._by_pair.get
        heap = []
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))

        def get_pair_rank(position: int) -> int:
            return get_rank(ids[position] << 32 | ids[next_pos[position]], NO_TOKEN)

        def push_pairs(*positions: int) -> None:
            for position in positions:
                if (rank := get_pair_rank(position)) != NO_TOKEN:
                    heapq.heappush(heap, (rank, position))

        push_pairs(*range(1, len(parts)))
        while heap:
            rank, left = heapq.heappop(heap)
            if rank == get_pair_rank(left):
                right = next_pos[left]
                ids[left], ids[right] = rank, NO_TOKEN
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_pairs(prev_pos[left], left)
        return ids[1:-1]

    @cached_property
    def _by_pair(self) -> dict[int, int]:
        return dict(zip(self._keys.tolist(), self._merged.tolist()))


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left << 32 | right).view(np.uint64)
