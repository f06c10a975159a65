"""Binary fuse filters (Graf and Lemire, 2022): static sets of 64-bit keys at about 19 bits per key.

Each key hashes to one slot in each of three consecutive segments, and is reported as a member if
the three values XOR to its fingerprint. There are no false negatives, and the false positive rate
is 1 in 65,536.
"""

from itertools import count
from math import ceil, log
from typing import NamedTuple

import numpy as np

from shoptrail.llm.arrays import mix64

FINGERPRINT_DTYPE = np.dtype("<u2")


class FuseFilter(NamedTuple):
    seed: int
    segment_length: int
    table: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        keys = np.unique(keys)
        # Use the paper's sizing for 3-wise filters, with which nearly every seed succeeds.
        size = max(len(keys), 2)
        segment_length = 1 << min(18, int(log(size, 3.33) + 2.25))
        min_slots = size * max(1.125, 0.875 + 0.25 * log(1e6, size))
        num_segments = max(3, ceil(min_slots / segment_length))
        candidates = (
            cls(
                seed,
                segment_length,
                np.zeros(num_segments * segment_length, FINGERPRINT_DTYPE),
            )
            for seed in count()
        )
        return next(candidate for candidate in candidates if candidate._fill(keys))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        slots, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.table[slots], axis=1) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        length = self.segment_length
        hashes = mix64(mix64(keys) + np.uint64(self.seed))
        first = (hashes >> 32) * (len(self.table) - 2 * length) >> 32
        rehashed = mix64(hashes)
        second = (first + length) ^ (rehashed % length)
        third = (first + 2 * length) ^ ((rehashed >> 18) % length)
        return np.column_stack([first, second, third]).view(np.int64), rehashed >> 48

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots, then assign those slots in reverse order.

        Return whether every key was peeled.
        """
        slots, fingerprints = self._locate(keys)
        key_counts = np.bincount(slots.ravel(), minlength=len(self.table))
        # Once a slot has only one key left, the sum of its key indices identifies that key.
        index_sums = np.zeros_like(key_counts)
        np.add.at(index_sums, slots.ravel(), np.repeat(np.arange(len(keys)), 3))

        layers = []
        singletons = np.flatnonzero(key_counts == 1)
        while len(singletons):
            peeled, first_indices = np.unique(index_sums[singletons], return_index=True)
            layers.append((peeled, singletons[first_indices]))
            updated_slots = slots[peeled].ravel()
            np.subtract.at(key_counts, updated_slots, 1)
            np.subtract.at(index_sums, updated_slots, np.repeat(peeled, 3))
            singletons = updated_slots[key_counts[updated_slots] == 1]
        for peeled, assigned_slots in reversed(layers):
            slot_xor = np.bitwise_xor.reduce(self.table[slots[peeled]], axis=1)
            self.table[assigned_slots] = fingerprints[peeled] ^ slot_xor
        return not key_counts.any()
