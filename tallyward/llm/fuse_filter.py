"""A static binary fuse filter (Graf and Lemire, 2022).

It has no false negatives, has a false positive rate of 1 in 65,536, and uses 18 to 21 bits per key.
"""

from __future__ import annotations

import itertools
import math
import struct
from dataclasses import dataclass

import numpy as np

from tallyward.llm.arrays import mix

_HEADER = "<II"


@dataclass(frozen=True)
class FuseFilter:
    """Approximate membership filter. Each key maps to slots in three adjacent segments that XOR to its fingerprint."""

    seed: int
    segment_length: int
    table: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from any number of 64-bit keys. Duplicate keys are allowed."""
        keys = np.unique(keys)
        # Sizing parameters from the paper for three slots per key.
        log_num_keys = math.log(max(len(keys), 2))
        segment_length = 1 << min(int(log_num_keys / math.log(3.33) + 2.25), 18)
        capacity = len(keys) * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_num_keys)
        num_segments = max(math.ceil(capacity / segment_length), 3)
        for seed in itertools.count():
            candidate = cls(
                seed,
                segment_length,
                np.zeros((num_segments + seed // 4) * segment_length, np.uint16),
            )
            if candidate._fill(keys):
                return candidate

    @classmethod
    def from_bytes(cls, data: bytes) -> FuseFilter:
        """Deserialize a filter written by ``to_bytes``."""
        return cls(
            *struct.unpack_from(_HEADER, data),
            np.frombuffer(data, "<u2", offset=struct.calcsize(_HEADER)),
        )

    def to_bytes(self) -> bytes:
        """Serialize the filter for storage."""
        return (
            struct.pack(_HEADER, self.seed, self.segment_length)
            + self.table.astype("<u2").tobytes()
        )

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is False for keys that are definitely not in the filter."""
        slots, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.table[slots]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        length = self.segment_length
        hashes = mix(mix(keys) + self.seed)
        first_slot = hashes % (len(self.table) - 2 * length)
        secondary_hashes = mix(hashes)
        second_slot = (first_slot + length) ^ (secondary_hashes & (length - 1))
        third_slot = (first_slot + 2 * length) ^ (
            (secondary_hashes >> 18) & (length - 1)
        )
        return np.stack([first_slot, second_slot, third_slot]).view(np.int64), (
            secondary_hashes >> 48
        ).astype(np.uint16)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots in rounds, then assign the slots in reverse. Return False if peeling fails."""
        slots, fingerprints = self._locate(keys)
        key_counts = np.bincount(slots.ravel(), minlength=len(self.table))
        key_index_sums = np.zeros(len(self.table), np.int64)
        np.add.at(key_index_sums, slots.ravel(), np.tile(np.arange(len(keys)), 3))
        rounds = []
        singleton_slots = np.flatnonzero(key_counts == 1)
        while len(singleton_slots):
            peeled, first_indices = np.unique(
                key_index_sums[singleton_slots], return_index=True
            )
            rounds.append((peeled, singleton_slots[first_indices]))
            affected_slots = slots[:, peeled].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, np.tile(peeled, 3))
            singleton_slots = affected_slots[key_counts[affected_slots] == 1]
        if key_counts.any():
            return False
        for peeled, assigned_slots in reversed(rounds):
            self.table[assigned_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.table[slots[:, peeled]]
            )
        return True
