"""A minimal perfect hash function using cascading bit arrays (BBHash), after Limasset et al., "Fast and
Scalable Minimal Perfect Hashing for Massive Key Sets" (2017).

Each level hashes the remaining keys into a bit array and sets the bits hit by exactly one key. A key's
slot is the rank of its bit (the number of set bits before it), so n keys map to slots 0 to n - 1. This
takes about five bits per key, and a lookup reads fewer than two levels on average.
"""

from dataclasses import dataclass

import numpy as np

from billweave.llm.arrays import sizes_to_offsets, mix64

_SLOTS_PER_KEY = 2
_MAX_LEVELS = 64


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash function over keys that are rows of two well-mixed 64-bit words.

    Attributes:
        level_words: The size of each level in 64-bit words.
        words: The concatenated bit arrays of all levels.
        ranks: The number of set bits before each word.
    """

    level_words: np.ndarray
    words: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for ``keys``, which must be distinct."""
        levels: list[np.ndarray] = []
        while len(keys) or not levels:
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash function must be distinct")
            words = _SLOTS_PER_KEY * len(keys) // 64 + 1
            positions = _hash_to_slots(keys, len(levels), words)
            is_singleton = np.bincount(positions, minlength=64 * words) == 1
            levels.append(np.packbits(is_singleton, bitorder="little").view("<u8"))
            keys = keys[~is_singleton[positions]]
        words = np.concatenate(levels)
        return cls(
            np.array([len(level) for level in levels]),
            words,
            sizes_to_offsets(np.bitwise_count(words))[:-1],
        )

    @classmethod
    def from_buffer(cls, buffer) -> tuple["PerfectHash", int]:
        """Deserialise ``to_bytes`` output from the start of ``buffer`` without copying.

        Returns the hash function and its serialised size in bytes.
        """
        num_levels = int(np.frombuffer(buffer, "<i8", 1)[0])
        level_words = np.frombuffer(buffer, "<i8", num_levels, 8)
        header_size = 8 * (num_levels + 1)
        num_words = int(level_words.sum())
        words = np.frombuffer(buffer, "<u8", num_words, header_size)
        ranks = np.frombuffer(buffer, "<u4", num_words, header_size + 8 * num_words)
        return cls(level_words, words, ranks), header_size + 12 * num_words

    def to_bytes(self) -> bytes:
        """Serialise the level count, level sizes, words and ranks, all little-endian."""
        header = np.array([len(self.level_words), *self.level_words], "<i8")
        return (
            header.tobytes() + self.words.tobytes() + self.ranks.astype("<u4").tobytes()
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key outside the original key set maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, num_words in enumerate(self.level_words.tolist()):
            positions = _hash_to_slots(keys[pending], level, num_words)
            word_indices = word_offset + (positions >> 6)
            bit_masks = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = self.words[word_indices] & bit_masks != 0
            ranks = self.ranks[word_indices] + np.bitwise_count(
                self.words[word_indices] & (bit_masks - np.uint64(1))
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + num_words
            if not len(pending):
                break
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    return (
        mix64(keys[:, 0] + np.uint64(level) * keys[:, 1]) % np.uint64(64 * num_words)
    ).astype(np.int64)
