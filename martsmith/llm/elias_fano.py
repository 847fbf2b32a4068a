"""Elias-Fano encoding of sorted integers, with random access.

For n values below u, the low log2(u/n) bits of each are stored verbatim. The remaining high bits h
of the i-th value set bit h + i of a bit vector, so locating the i-th set bit ("select") recovers
them. This uses about 2 + log2(u/n) bits per value, within one bit of the theoretical minimum.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

_HEADER = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER)
_WORD, _SAMPLE = np.dtype("<u8"), np.dtype("<u4")
_SAMPLE_INTERVAL = 128


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. ``samples`` holds the position of every 128th set bit of ``upper``."""

    count: int
    low_bits: int
    upper: np.ndarray
    samples: np.ndarray
    lower: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty, ascending array of uint64 values. Duplicates are allowed."""
        values = np.asarray(values, np.uint64)
        if not len(values) or (values[1:] < values[:-1]).any():
            raise ValueError(
                "Elias-Fano coding needs at least one value, in ascending order"
            )
        low_bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        positions = (values >> low_bits).astype(np.int64) + np.arange(len(values))
        upper = np.zeros((positions[-1] // 64 + 1) * 64, np.uint8)
        upper[positions] = 1
        lower = (values[:, None] >> np.arange(low_bits, dtype=np.uint64) & 1).astype(
            np.uint8
        )
        return cls(
            count=len(values),
            low_bits=low_bits,
            upper=np.packbits(upper, bitorder="little").view(_WORD),
            samples=positions[::_SAMPLE_INTERVAL].astype(_SAMPLE),
            lower=np.packbits(lower, bitorder="little"),
        )

    @classmethod
    def from_buffer(cls, buffer: bytes | memoryview, offset: int = 0) -> EliasFano:
        """Deserialize the output of :meth:`to_bytes` at ``offset`` without copying."""
        count, low_bits, num_words = struct.unpack_from(_HEADER, buffer, offset)
        offset += _HEADER_BYTES
        upper = np.frombuffer(buffer, _WORD, num_words, offset)
        offset += upper.nbytes
        samples = np.frombuffer(buffer, _SAMPLE, -(-count // _SAMPLE_INTERVAL), offset)
        lower = np.frombuffer(
            buffer, np.uint8, -(-count * low_bits // 8), offset + samples.nbytes
        )
        return cls(count, low_bits, upper, samples, lower)

    def to_bytes(self) -> bytes:
        """Serialize a header of three sizes, followed by the upper bits, samples and lower bits."""
        header = struct.pack(_HEADER, self.count, self.low_bits, len(self.upper))
        return (
            header
            + self.upper.tobytes()
            + self.samples.tobytes()
            + self.lower.tobytes()
        )

    @property
    def nbytes(self) -> int:
        """The size in bytes of the output of :meth:`to_bytes`."""
        return (
            _HEADER_BYTES + self.upper.nbytes + self.samples.nbytes + self.lower.nbytes
        )

    def take(self, indexes: np.ndarray | list[int]) -> np.ndarray:
        """Return the values at ``indexes`` without decoding the rest of the sequence."""
        indexes = np.asarray(indexes, np.int64)
        if ((indexes < 0) | (indexes >= self.count)).any():
            raise IndexError(f"there are {self.count} values")
        bit_offsets = indexes[:, None] * self.low_bits + np.arange(self.low_bits)
        bits = (self.lower[bit_offsets >> 3] >> (bit_offsets & 7) & 1).astype(np.uint64)
        low = (bits << np.arange(self.low_bits, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        return (self._select(indexes) - indexes).astype(
            np.uint64
        ) << self.low_bits | low

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Locate set bits by rank, skipping whole words by popcount from the preceding sample."""
        sample_idx, to_skip = np.divmod(ranks, _SAMPLE_INTERVAL)
        word_idx, first_bit = np.divmod(self.samples[sample_idx].astype(np.int64), 64)
        bits = self.upper[word_idx] & (~np.uint64(0) << first_bit.astype(np.uint64))
        pending = np.flatnonzero(np.bitwise_count(bits) <= to_skip)
        while len(pending):
            to_skip[pending] -= np.bitwise_count(bits[pending])
            word_idx[pending] += 1
            bits[pending] = self.upper[word_idx[pending]]
            pending = pending[np.bitwise_count(bits[pending]) <= to_skip[pending]]

        bit_offsets = np.zeros(len(ranks), np.uint64)
        for step in (32, 16, 8, 4, 2, 1):
            prefix_counts = np.bitwise_count(
                bits & ((np.uint64(1) << (bit_offsets + step)) - 1)
            )
            bit_offsets[prefix_counts <= to_skip] += step
        return word_idx * 64 + bit_offsets.astype(np.int64)
