"""A minimal perfect hash function built with the hash-and-displace algorithm.

Keys are hashed into small buckets, and each bucket is assigned a *pilot* (a hash seed) that maps
its keys to free slots. Large buckets are placed first, while most slots are free. A single-key
bucket stores the index of a remaining slot directly (Belazzougui, Botelho and Dietzfelbinger, Hash,
Displace, and Compress, 2009).
"""

from itertools import count

import numpy as np

from recordlens.llm.dedup.shingles import mix_hashes

_KEYS_PER_BUCKET = 2


class PerfectHash:
    """Maps ``n`` distinct uint64 keys one-to-one onto the slots ``0`` to ``n - 1``.

    Keys are not stored. Unknown keys also map to a valid slot, so callers must verify the match.
    """

    def __init__(self, keys: np.ndarray) -> None:
        if not 0 < len(keys) == len(np.unique(keys)):
            raise ValueError("A perfect hash needs at least one key, and no key twice")
        self._size = np.uint64(len(keys))
        self._pilots = np.zeros(len(keys) // _KEYS_PER_BUCKET + 1, np.int32)
        buckets = self._buckets(keys)
        order = np.argsort(buckets)
        keys = keys[order]
        bucket_sizes = np.bincount(buckets)[buckets[order]]
        is_free = np.ones(len(keys), bool)
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            self._place(
                keys[bucket_sizes == bucket_size].reshape(-1, bucket_size), is_free
            )
        self._pilots[self._buckets(keys[bucket_sizes == 1])] = ~np.flatnonzero(is_free)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key."""
        pilots = self._pilots[self._buckets(keys)]
        return np.where(pilots < 0, ~pilots, self._slots(keys, pilots))

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return _hash_to_range(mix_hashes(keys), np.uint64(len(self._pilots)))

    def _slots(self, keys: np.ndarray, pilots: np.ndarray) -> np.ndarray:
        return _hash_to_range(
            mix_hashes(mix_hashes(~keys) + pilots.astype(np.uint64)), self._size
        )

    def _place(self, pending: np.ndarray, is_free: np.ndarray) -> None:
        """Assign pilots to equal-sized buckets (rows of keys), trying each pilot on all pending ones."""
        for pilot in count():
            if not len(pending):
                return
            slots = self._slots(pending, np.array([pilot]))
            fits = is_free[slots].all(axis=1)
            _, inverse, slot_counts = np.unique(
                slots[fits], return_inverse=True, return_counts=True
            )
            fits[fits] = (
                (slot_counts[inverse] == 1).reshape(-1, slots.shape[1]).all(axis=1)
            )
            is_free[slots[fits]] = False
            self._pilots[self._buckets(pending[fits, 0])] = pilot
            pending = pending[~fits]


def _hash_to_range(hashes: np.ndarray, limit: np.uint64) -> np.ndarray:
    return ((mix_hashes(hashes) >> 32) * limit >> 32).view(np.int64)
