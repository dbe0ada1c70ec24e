"""Elias-Fano encoding of non-decreasing integers, with a select index for random access."""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_SAMPLE_INTERVAL = 256
_HEADER = struct.Struct("<IIB")


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    bits = np.unpackbits(packed[start // 8 : (stop + 7) // 8], bitorder="little")
    return bits[start % 8 :][: stop - start]


@dataclass(frozen=True)
class EliasFano:
    """A sorted sequence of ``count`` values up to u, using about 2 + log2(u / count) bits each.

    The lowest ``low_bits`` bits of each value are bit-packed into ``lows``. The value at index i
    also sets bit ``i + (value >> low_bits)`` of ``highs``. ``samples`` holds the 32-bit position of
    every 256th set bit, so any other set bit can be located with a short scan.
    """

    count: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of 1 to 2**30 unsigned integers."""
        values = np.ascontiguousarray(values, "<u8")
        count = len(values)
        if not 0 < count <= 2**30 or np.any(values[1:] < values[:-1]):
            raise ValueError("expected from one to 2**30 values that never descend")
        low_bits = max((int(values[-1]) // count).bit_length() - 1, 0)
        value_bytes = values.view(np.uint8).reshape(count, 8)
        lows = np.unpackbits(value_bytes, axis=1, count=low_bits, bitorder="little")
        positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        highs = np.zeros(positions[-1] + 1, bool)
        highs[positions] = True
        return cls(
            count,
            low_bits,
            np.packbits(lows, bitorder="little"),
            np.packbits(highs, bitorder="little"),
            positions[::_SAMPLE_INTERVAL].astype("<u4"),
        )

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Return the positions of the set bits in ``highs`` with rank in ``[start, stop)``."""
        end_idx = (stop - 1) // _SAMPLE_INTERVAL + 1
        begin = int(self.samples[start // _SAMPLE_INTERVAL])
        end = (
            int(self.samples[end_idx])
            if end_idx < len(self.samples)
            else 8 * len(self.highs)
        )
        positions = begin + np.flatnonzero(_unpack_bits(self.highs, begin, end))
        return positions[start % _SAMPLE_INTERVAL :][: stop - start]

    def values(self, start: int, stop: int) -> np.ndarray:
        """Decode only the values at indices ``[start, stop)``."""
        if not 0 <= start < stop <= self.count:
            raise IndexError(f"no values {start}:{stop} among {self.count}")
        highs = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        low_bits = _unpack_bits(self.lows, start * self.low_bits, stop * self.low_bits)
        bit_weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        lows = low_bits.reshape(stop - start, self.low_bits) @ bit_weights
        return highs << np.uint64(self.low_bits) | lows

    def write(self, stream: BinaryIO) -> None:
        """Write a header (``count``, ``highs`` byte length, ``low_bits``) and the three arrays."""
        stream.write(_HEADER.pack(self.count, len(self.highs), self.low_bits))
        for array in (self.lows, self.highs, self.samples):
            stream.write(array.tobytes())

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        """Deserialise a sequence written by ``write``."""
        count, high_bytes, low_bits = _HEADER.unpack(stream.read(_HEADER.size))
        lows = np.frombuffer(stream.read((count * low_bits + 7) // 8), np.uint8)
        highs = np.frombuffer(stream.read(high_bytes), np.uint8)
        sample_count = (count - 1) // _SAMPLE_INTERVAL + 1
        samples = np.frombuffer(stream.read(4 * sample_count), "<u4", sample_count)
        return cls(count, low_bits, lows, highs, samples)
