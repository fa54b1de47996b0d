"""Byte strings stored in one contiguous buffer (Arrow layout), and their word boundaries."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tillcast.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    segment_sums,
    find_true_runs,
)

_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_VECTORISED_HASH_BYTES = 64


@dataclass(frozen=True)
class WordBoundaries:
    """Start and stop positions of words in a buffer, with each text's offset into those arrays."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty."""
        array = column.cast(pa.large_binary())
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if array.null_count:
            array = array.fill_null(b"")
        if not len(array):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def holding(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each buffer position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points and each text's offset into them. Texts must be valid UTF-8."""
        utf32 = self.data.tobytes().decode().encode("utf-32-le")
        return np.frombuffer(utf32, "<u4"), lengths_to_offsets(
            segment_sums(self.data & 0xC0 != 0x80, self.offsets)
        )

    def is_space(self) -> np.ndarray:
        return (self.data == 0x20) | (self.data - np.uint8(0x09) <= 0x0D - 0x09)

    def words(self) -> WordBoundaries:
        """Return the boundaries of words separated by ASCII whitespace."""
        return self.runs(~self.is_space())

    def runs(self, mask: np.ndarray) -> WordBoundaries:
        starts, stops = find_true_runs(mask, self.offsets)
        return WordBoundaries(starts, stops, np.searchsorted(starts, self.offsets))

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Copy the given byte ranges into a new Arrow array."""
        if np.all(starts[1:] >= stops[:-1]):
            boundaries = np.concatenate([[0], np.column_stack([starts, stops]).ravel()])
            return (
                Texts(self.data, boundaries)
                .to_arrow()
                .take(np.arange(1, len(boundaries), 2))
            )
        data = self.data.tobytes()
        slices = [
            data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        return pa.array(slices, pa.large_binary())

    def without(self, mask: np.ndarray) -> "Texts":
        retained_runs = self.runs(~mask)
        slices = Texts.of(self.cut(retained_runs.starts, retained_runs.stops))
        return Texts(slices.data, slices.offsets[retained_runs.offsets])

    def eights(self) -> np.ndarray:
        """Return the 8-byte window at each position as a uint64, zero-padded past the buffer's end."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range."""
        windows, lengths = self.eights(), stops - starts
        hashes = lengths.astype(np.uint64) * GOLDEN_RATIO_64
        pending = np.arange(len(starts))
        for byte_offset in range(0, _VECTORISED_HASH_BYTES, 8):
            remaining_bytes = lengths[pending] - byte_offset
            masked_windows = (
                windows[starts[pending] + byte_offset]
                & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ masked_windows)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[starts[index] : stops[index]]
            )
        return hashes


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in order of first appearance, and each input's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value, which Spark transfers much faster than separate rows."""
    data = np.ascontiguousarray(values).view(np.uint8)
    return Texts(data, offsets.astype(np.int64) * values.itemsize).to_arrow()


def unpack(column: pa.Array | pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Recover the values and offsets from a column created by :func:`pack`."""
    packed = Texts.of(column)
    return packed.data.view(dtype), packed.offsets // np.dtype(dtype).itemsize
