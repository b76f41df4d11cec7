"""Minimal perfect hashing, based on Limasset et al., "Fast and Scalable Minimal Perfect Hashing", SEA 2017.

Keys are hashed into a bitmap. Collision-free keys set their bit, and colliding keys are rehashed into a
smaller bitmap at the next level. A key's slot is the rank of its bit (the number of set bits before it),
so n keys map to slots 0 to n - 1. A lookup probes 1.6 levels on average, regardless of n.
"""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import mix, lengths_to_offsets

_BITS_PER_KEY = 2
_MAX_LEVELS = 64


@dataclass(frozen=True)
class PerfectHash:
    """Stores the concatenated bitmaps as 64-bit words, each level's bit offset, and the set-bit count before each word."""

    words: np.ndarray
    levels: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash from ``keys``, which has one row of two unsigned 64-bit hashes per distinct key."""
        bitmaps = []
        while len(keys):
            if len(bitmaps) == _MAX_LEVELS:
                raise ValueError("The keys of a perfect hash must be distinct")
            n_bits = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _bit_positions(keys, len(bitmaps), n_bits)
            bitmaps.append(np.bincount(positions, minlength=n_bits) == 1)
            keys = keys[~bitmaps[-1][positions]]
        words = np.packbits(
            np.concatenate([np.empty(0, bool), *bitmaps]), bitorder="little"
        ).view("<u8")
        return cls(
            words,
            lengths_to_offsets([len(bitmap) for bitmap in bitmaps]),
            lengths_to_offsets(np.bitwise_count(words)),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. An unknown key maps to either another key's slot or -1."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, (start, stop) in enumerate(zip(self.levels, self.levels[1:])):
            word_indices, bit_indices = np.divmod(
                start + _bit_positions(keys[unresolved], level, int(stop - start)), 64
            )
            words = self.words[word_indices]
            masks = np.uint64(1) << bit_indices.view(np.uint64)
            is_set = (words & masks) != 0
            slots[unresolved[is_set]] = (
                self.ranks[word_indices] + np.bitwise_count(words & (masks - 1))
            )[is_set]
            unresolved = unresolved[~is_set]
            if not len(unresolved):
                break
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (mix(keys[:, 0] + level * (keys[:, 1] | 1)) % n_bits).view(np.int64)
