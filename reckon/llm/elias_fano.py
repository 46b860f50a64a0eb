"""Elias-Fano coding of non-decreasing integers with access to any of them.

Each value is split into low bits, stored as they are, and high bits, stored
as the positions of ones in a bit vector. That takes about two bits per value
beyond the low ones, where a plain offset table takes 64. Sampled positions
are stored with them, so that a value is found from the nearest sample and
nothing else is decoded.
"""

from __future__ import annotations

import struct

import numpy as np

# The position of every so many ones is stored, in 32 bits where they suffice.
SAMPLE = 256
HEADER = "<QQBQQQ"


class EliasFano:
    """A non-decreasing sequence of integers from 0 up."""

    def __init__(self, n: int, last: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray) -> None:
        self.n, self.last, self.low_bits = n, last, low_bits
        self._low, self._high = low, high
        self._samples = samples.view(_width(high))

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode ``values``, which must not decrease."""
        values = np.asarray(values, np.uint64)
        n, last = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (last // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        high = np.zeros((last >> low_bits) + n + 1 if n else 0, np.uint8)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high[ones] = 1
        high = np.packbits(high, bitorder="little")
        return cls(n, last, low_bits, low, high, ones[::SAMPLE].astype(_width(high)).view(np.uint8))

    def to_bytes(self) -> bytes:
        return struct.pack(HEADER, self.n, self.last, self.low_bits, len(self._low), len(self._high), self._samples.nbytes) \
            + self._low.tobytes() + self._high.tobytes() + self._samples.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, last, low_bits, *sizes = struct.unpack_from(HEADER, data)
        places = np.cumsum([struct.calcsize(HEADER), *sizes[:-1]]).tolist()
        return cls(n, last, low_bits, *(np.frombuffer(data, np.uint8, k, at) for k, at in zip(sizes, places, strict=True)))

    def _low_of(self, i: int) -> int:
        first = i * self.low_bits
        part = int.from_bytes(self._low[first >> 3:(first + self.low_bits + 7) >> 3].tobytes(), "little")
        return part >> (first & 7) & ((1 << self.low_bits) - 1)

    def _select(self, i: int) -> int:
        """Position of the i-th one of the high bits, counted on from the last sample before it."""
        position = int(self._samples[i // SAMPLE])
        left, byte = i % SAMPLE, position >> 3
        word = int(self._high[byte]) >> (position & 7) << (position & 7)
        while (ones := word.bit_count()) <= left:
            left, byte = left - ones, byte + 1
            word = int(self._high[byte])
        for _ in range(left):
            word &= word - 1
        return byte * 8 + (word & -word).bit_length() - 1

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        return self._select(i) - i << self.low_bits | self._low_of(i)

    def between(self, first: int, last: int) -> np.ndarray:
        """Values ``first`` up to ``last``, decoding these alone."""
        if first >= last:
            return np.zeros(0, np.uint64)
        ones = np.flatnonzero(_bits(self._high, start := self._select(first), self._select(last - 1) + 1)) + start
        high = (ones - np.arange(first, last)).astype(np.uint64)
        bits = _bits(self._low, first * self.low_bits, last * self.low_bits).reshape(last - first, self.low_bits)
        low = (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return high << np.uint64(self.low_bits) | low


def _width(high: np.ndarray) -> str:
    """Type of a position in the bytes ``high``."""
    return "<u4" if len(high) < 1 << 29 else "<u8"


def _bits(data: np.ndarray, start: int, stop: int) -> np.ndarray:
    skipped = start & 7
    return np.unpackbits(data[start >> 3:(stop + 7) >> 3], count=skipped + stop - start, bitorder="little")[skipped:]
