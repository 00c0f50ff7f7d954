"""Binary fuse filter for approximate membership tests on a static set.

Uses about nine bits per key, with no false negatives and a false positive rate of 1/256.

See Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters", 2022. A key maps to
one slot in each of three consecutive segments, and those three bytes XOR to the key's fingerprint.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from kerbside.llm.arrays import mix64


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment_length: int
    slots: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from 64-bit keys, retrying with new seeds until construction succeeds."""
        keys = np.unique(keys)
        # Sizing parameters from the paper for three slots per key.
        n_keys = max(keys.size, 2)
        segment_length = 1 << min(18, int(math.log(n_keys, 3.33) + 2.25))
        capacity = n_keys * max(1.125, 0.875 + 0.25 * math.log(1e6, n_keys))
        n_slots = max(3, math.ceil(capacity / segment_length)) * segment_length
        for seed in count(1):
            fuse_filter = cls(seed, segment_length, np.zeros(n_slots, np.uint8))
            if fuse_filter._fill(keys):
                return fuse_filter

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        slot_indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.slots[slot_indices], axis=1) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the three slot indices and the fingerprint of each key."""
        segment_length = self.segment_length
        first_hash = mix64(
            keys.astype(np.uint64) + mix64(np.array([self.seed], np.uint64))
        )
        second_hash = mix64(first_hash)
        first_slot = first_hash % (self.slots.size - 2 * segment_length)
        second_slot = (first_slot + segment_length) ^ (
            second_hash & (segment_length - 1)
        )
        third_slot = (first_slot + 2 * segment_length) ^ (
            (second_hash >> 18) & (segment_length - 1)
        )
        slot_indices = np.column_stack([first_slot, second_slot, third_slot]).astype(
            np.int64
        )
        return slot_indices, (second_hash >> 56).astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots, then assign those slots in reverse order.

        Return False if some keys cannot be peeled.
        """
        slot_indices, fingerprints = self._locate(keys)
        key_counts = np.bincount(slot_indices.ravel(), minlength=self.slots.size)
        # When a slot has one key left, its sum of key indices equals that key's index.
        key_index_sums = np.zeros(self.slots.size, np.int64)
        np.add.at(
            key_index_sums, slot_indices.ravel(), np.repeat(np.arange(keys.size), 3)
        )

        peel_rounds = []
        singleton_slots = np.flatnonzero(key_counts == 1)
        while singleton_slots.size:
            peeled, first_indices = np.unique(
                key_index_sums[singleton_slots], return_index=True
            )
            peel_rounds.append((peeled, singleton_slots[first_indices]))
            affected_slots = slot_indices[peeled].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, np.repeat(peeled, 3))
            singleton_slots = affected_slots[key_counts[affected_slots] == 1]
        if key_counts.any():
            return False

        for peeled, assigned_slots in reversed(peel_rounds):
            other_slots_xor = np.bitwise_xor.reduce(
                self.slots[slot_indices[peeled]], axis=1
            )
            self.slots[assigned_slots] = fingerprints[peeled] ^ other_slots_xor
        return True
