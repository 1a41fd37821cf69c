"""A minimal perfect hash over digests: each of n digests gets its own slot from 0 to n-1.

Level by level, each remaining digest picks a bit; a digest that is alone on its bit stays,
the others go to the next level with a new seed. The slot is the rank of the bit. A digest
that is not in the set may get any slot, so callers compare the full digest that the slot
holds.
"""

from __future__ import annotations

import numpy as np

from autoledger.llm.hashing import mix

#: Bits of a level for each digest that reaches it.
SPREAD = 2


class PerfectHash:
    def __init__(self, digests: np.ndarray):
        """``digests``: distinct rows of four 64-bit values."""
        self.levels: list[np.ndarray] = []
        self.ranks: list[np.ndarray] = []
        taken, left = 0, digests
        while len(left):
            size = SPREAD * len(left)
            at = self._place(left, len(self.levels), size)
            bits = np.bincount(at, minlength=size) == 1
            self.levels.append(bits)
            self.ranks.append(taken + np.cumsum(bits) - 1)
            taken += int(bits.sum())
            left = left[~bits[at]]

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((2 * level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        value = mix(digests[:, level % 4] ^ seed) ^ digests[:, (level + 1) % 4]
        return (mix(value) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; -1 where no level has its bit."""
        slots = np.full(len(digests), -1, np.int64)
        left = np.arange(len(digests))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            at = self._place(digests[left], level, len(bits))
            hit = bits[at]
            slots[left[hit]] = ranks[at[hit]]
            left = left[~hit]
        return slots
