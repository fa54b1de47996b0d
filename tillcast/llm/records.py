"""Fixed-width byte records, stored as columns of 64-bit words.

NumPy gathers, shifts and compares whole words many times faster than rows of single bytes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillcast.llm.arrays import GOLDEN_RATIO_64


@dataclass(frozen=True)
class Records:
    """Records packed into words in big-endian order and zero-padded beyond ``width`` bytes."""

    words: list[np.ndarray]
    width: int

    @classmethod
    def of(cls, data: bytes | np.ndarray, width: int, length: int = 1) -> "Records":
        """Read sliding windows of ``length`` values of ``width`` bytes, zero-padding at the end."""
        padded = b"".join([data, bytes(width * length + 8)])
        count = len(data) // width
        starts = range(0, width * length, 8)
        words = [np.ndarray(count, ">u8", padded, start, (width,)) for start in starts]
        return cls._trimmed([word.astype(np.uint64) for word in words], width * length)

    @classmethod
    def join(cls, parts: Sequence["Records"]) -> "Records":
        """Concatenate the corresponding records of ``parts`` into wider records."""
        words, width = [], 0
        for part in parts:
            bit_offset = 8 * (width % 8)
            for word in part.words:
                if bit_offset:
                    words[-1] = words[-1] | word >> bit_offset
                words.append(word << 64 - bit_offset if bit_offset else word)
            width += part.width
            del words[(width + 7) // 8 :]
        return cls(words, width)

    def __len__(self) -> int:
        return len(self.words[0])

    def __getitem__(self, rows: np.ndarray) -> "Records":
        return Records([word[rows] for word in self.words], self.width)

    def field(self, start: int, width: int) -> "Records":
        first_word = start // 8
        bit_offset = 8 * (start % 8)
        words = [
            word << bit_offset for word in self.words[first_word:][: (width + 7) // 8]
        ]
        for word, next_word in zip(
            words, self.words[first_word + 1 :] if bit_offset else []
        ):
            word |= next_word >> 64 - bit_offset
        return Records._trimmed(words, width)

    def without_common_prefix(self) -> "Records":
        """Strip up to seven leading bytes shared by all records, preserving their sort order."""
        differing_bits = int(self.words[0].min() ^ self.words[0].max())
        prefix_length = min((64 - differing_bits.bit_length()) // 8, 7, self.width - 1)
        return self.field(prefix_length, self.width - prefix_length)

    def cells(self) -> np.ndarray:
        """Return each record as a single fixed-width binary value."""
        rows = np.stack(self.words, axis=1, dtype=">u8")
        return np.ndarray(
            len(self), f"V{self.width}", rows, strides=(8 * len(self.words),)
        ).copy()

    def keys(self) -> np.ndarray:
        """Return keys that sort in lexicographic byte order, as integers if the records fit."""
        return self.words[0] if self.width <= 8 else self.cells().view(f"S{self.width}")

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one row index per distinct record, in ascending order, and the inverse indices.

        Records are written to a hash table that holds one record per slot. Those equal to their
        slot's occupant are resolved, and collisions are retried with a different hash.
        """
        pending = np.arange(len(self))
        representatives = np.arange(len(self))
        words, multiplier = self.words, int(GOLDEN_RATIO_64)
        while len(pending):
            bits = len(pending).bit_length() + 1
            hashes = np.zeros(len(pending), np.uint64)
            for word in words:
                hashes ^= word ^ word >> 29
                hashes *= multiplier
            slots = (hashes >> 64 - bits).view(np.int64)
            table = np.empty(1 << bits, np.int32)
            table[slots] = np.arange(len(pending), dtype=np.int32)
            occupants = table[slots].astype(np.int64)
            representatives[pending] = pending[occupants]
            collisions = np.flatnonzero(
                np.logical_or.reduce([word != word[occupants] for word in words])
            )
            pending, words = pending[collisions], [word[collisions] for word in words]
            multiplier = multiplier * int(GOLDEN_RATIO_64) % 2**64
        is_representative = representatives == np.arange(len(self))
        return (
            np.flatnonzero(is_representative),
            (np.cumsum(is_representative, dtype=np.int32) - 1)[representatives],
        )

    @classmethod
    def _trimmed(cls, words: list[np.ndarray], width: int) -> "Records":
        if width % 8:
            words[-1] &= 2**64 - 256 ** (8 - width % 8)
        return cls(words, width)
