"""An open-addressed hash table in NumPy that interns the n-grams of one batch. For use inside tasks."""

from __future__ import annotations

import zlib

import numpy as np

from coldshelf.llm.words import Words


class NgramTable:
    """Each distinct n-gram has one slot, with its hash in ``keys``, its bucket in ``buckets`` and its ``counts``.

    ``slots`` tells the slot of every occurrence. All occurrences probe at once, linearly, in a table that is at most
    half full. One stays in a slot only if its bytes are those of the slot's n-gram, so equal keys merge nothing.
    """

    def __init__(self, grams: Words, n_buckets: int, keys: np.ndarray | None = None):
        self._grams, self._n_buckets = grams, n_buckets
        waiting = np.arange(len(grams.starts))
        wanted = grams.xxhash64() if keys is None else keys
        capacity = 1 << (2 * len(wanted)).bit_length()
        owners = np.full(capacity, -1)
        self.keys = np.zeros(capacity, np.uint64)
        self.slots = (wanted & np.uint64(capacity - 1)).view(np.int64)
        while len(waiting):
            at = self.slots[waiting]
            free = owners[at] < 0
            owners[at[free]] = waiting[free]
            self.keys[at[free]] = wanted[owners[at[free]]]
            at_home = self.keys[at] == wanted[waiting]
            at_home[at_home] = grams.equal(owners[at[at_home]], waiting[at_home])
            waiting = waiting[~at_home]
            self.slots[waiting] = (self.slots[waiting] + 1) % capacity

        self.counts = np.bincount(self.slots, minlength=capacity)
        self._used = np.flatnonzero(self.counts)
        self.buckets = np.zeros(capacity, np.int32)
        self.buckets[self._used] = (
            np.fromiter(map(zlib.crc32, grams.spelled(owners[self._used])), np.int64)
            % n_buckets
        )

    def histogram(self) -> np.ndarray:
        """The number of occurrences in each bucket."""
        return np.bincount(
            self.buckets[self._used], self.counts[self._used], self._n_buckets
        ).astype(np.int64)

    def sums(self, bucket_values: np.ndarray) -> np.ndarray:
        """Per text, the sum of the values of its occurrences' buckets."""
        gathered = bucket_values[self.buckets[self.slots]]
        return np.diff(np.append(0, np.cumsum(gathered))[self._grams.first])
