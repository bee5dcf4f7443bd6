"""A minimal perfect hash over 64-bit keys: n distinct keys map to the numbers 0 to n-1 without storing the keys.

Each level hashes the keys that are still unplaced into a bit array a little larger than their number. A
key that is alone at its position gets that bit; the others go on to the next level. A key's number is the
count of set bits before its own. Looking up a key tries about 1.5 levels on average, whatever n is.
"""

from __future__ import annotations

import numpy as np

SPREAD = 2.0
WORD = 64


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit finalising mix of keys, different for each seed."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """`levels` holds the bit-array sizes in words, `words` all levels' bits one after the other."""

    def __init__(self, levels: np.ndarray, words: np.ndarray):
        self.levels, self.words = levels, words
        self.first = np.concatenate([[0], np.cumsum(levels)]).astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """keys: distinct 64-bit integers."""
        left, levels, words = keys.astype(np.uint64), [], []
        while len(left):
            size = max(1, int(np.ceil(SPREAD * len(left) / WORD)))
            at = mix(left, len(levels)) % np.uint64(size * WORD)
            alone = np.bincount(at.astype(np.int64), minlength=size * WORD) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            levels.append(size)
            left = left[~alone[at.astype(np.int64)]]
        return cls(np.array(levels, "<i8"), np.concatenate(words) if words else np.zeros(0, "<u8"))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1, or some number, for keys that were not there when it was built."""
        out = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, size in enumerate(self.levels.tolist()):
            if not len(open_):
                break
            at = mix(keys[open_], level) % np.uint64(size * WORD)
            word, bit = self.first[level] + (at // np.uint64(WORD)).astype(np.int64), at % np.uint64(WORD)
            held = self.words[word]
            hit = (held >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(held & ((np.uint64(1) << bit) - np.uint64(1)))
            out[open_[hit]] = self.before[word[hit]] + below[hit]
            open_ = open_[~hit]
        return out
