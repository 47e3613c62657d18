"""A minimal perfect hash function built from a cascade of bit arrays (BBHash; Limasset et al., 2017).

Each level hashes the remaining keys into twice as many slots. Keys without a collision set their slot's
bit, and colliding keys move on to the next level. A key's index is the rank of its bit, i.e. the number
of set bits before it. This uses about 3.3 bits per key and does not store the keys themselves.
"""

from dataclasses import dataclass

import numpy as np

from dosegrid.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets

_SLOTS_PER_KEY = 2
_WORD_BITS = 64


@dataclass(frozen=True)
class PerfectHash:
    """Maps each of the n keys it was built from to a unique index in [0, n)."""

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function from unsigned 64-bit keys, ignoring duplicates."""
        keys = np.unique_counts(keys).values
        sizes = []
        levels = []
        while len(keys):
            size = -(-_SLOTS_PER_KEY * len(keys) // _WORD_BITS) * _WORD_BITS
            slots = _hash_to_slots(keys, len(sizes), size)
            has_single_key = np.bincount(slots, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(has_single_key, bitorder="little").tobytes())
            keys = keys[~has_single_key[slots]]
        return cls(sizes, b"".join(levels))

    def numbers_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key. Unknown keys map to -1 or to another key's index."""
        words = np.frombuffer(self.bits, "<u8")
        word_ranks = lengths_to_offsets(np.bitwise_count(words))
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self.level_sizes):
            word_idx, bit_idx = np.divmod(
                level_start + _hash_to_slots(keys[pending], level, size), _WORD_BITS
            )
            mask = np.uint64(1) << bit_idx.astype(np.uint64)
            is_set = words[word_idx] & mask > 0
            indices[pending[is_set]] = (
                word_ranks[word_idx] + np.bitwise_count(words[word_idx] & (mask - 1))
            )[is_set]
            pending = pending[~is_set]
            level_start = level_start + size
        return indices


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level + 1) * int(GOLDEN_RATIO_64) % 2**64)
    return (mix64(keys + seed) % np.uint64(size)).astype(np.int64)
