"""Elias-Fano coding: stores n sorted integers below u in about n * (2 + log2(u / n)) bits, with random access."""

import struct
from dataclasses import dataclass

import numpy as np

_HEADER = struct.Struct("<IB")
_SAMPLE_DTYPE = np.dtype("<u4")
_SAMPLE_STEP = 256


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of fewer than 2**30 unsigned 64-bit values.

    The lowest ``low_bits`` bits of each value are packed into ``lows``. The upper bits are unary-coded: the value at
    index i sets bit ``(value >> low_bits) + i`` of ``highs``. ``samples`` stores the position of every 256th set bit,
    so a select query scans only a short range.
    """

    count: int
    low_bits: int
    samples: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode values sorted in ascending order. Duplicates are allowed."""
        values = np.ascontiguousarray(values, "<u8")
        if np.any(values[1:] < values[:-1]):
            raise ValueError("Elias-Fano coding needs ascending values.")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
        lows = np.unpackbits(
            values.view(np.uint8).reshape(count, 8),
            axis=1,
            count=low_bits,
            bitorder="little",
        )
        positions = (values >> low_bits).astype(np.int64) + np.arange(count)
        highs = np.zeros((max_value >> low_bits) + count, bool)
        highs[positions] = True
        samples = positions[::_SAMPLE_STEP].astype(_SAMPLE_DTYPE)
        return cls(
            count,
            low_bits,
            samples,
            *(np.packbits(bits, bitorder="little") for bits in (lows, highs)),
        )

    def to_bytes(self) -> bytes:
        """Serialize the sequence to bytes."""
        arrays = (self.samples, self.lows, self.highs)
        return _HEADER.pack(self.count, self.low_bits) + b"".join(
            array.tobytes() for array in arrays
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Create a zero-copy view of serialized data without decoding any values."""
        count, low_bits = _HEADER.unpack_from(data)
        samples = np.frombuffer(
            data, _SAMPLE_DTYPE, -(-count // _SAMPLE_STEP), _HEADER.size
        )
        bits = np.frombuffer(data, np.uint8, offset=_HEADER.size + samples.nbytes)
        return cls(
            count, low_bits, samples, *np.split(bits, [-(-count * low_bits // 8)])
        )

    def values(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in the index range ``[start, stop)``."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(
                f"There are no values {start} to {stop} among {self.count}."
            )
        if start == stop:
            return np.empty(0, np.uint64)
        high = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        low = _bits(self.lows, start * self.low_bits, stop * self.low_bits).reshape(
            stop - start, self.low_bits
        )
        return high << self.low_bits | (
            low << np.arange(self.low_bits, dtype=np.uint64)
        ).sum(axis=1)

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Return the positions in ``highs`` of the set bits with rank in ``[start, stop)``."""
        start_sample = start // _SAMPLE_STEP
        end_sample = -(-stop // _SAMPLE_STEP)
        start_bit = int(self.samples[start_sample])
        end_bit = (
            int(self.samples[end_sample])
            if end_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        base_rank = start_sample * _SAMPLE_STEP
        return (
            start_bit
            + np.flatnonzero(_bits(self.highs, start_bit, end_bit))[
                start - base_rank : stop - base_rank
            ]
        )


def _bits(packed: np.ndarray, start: int, end: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-end // 8)], bitorder="little")[
        start % 8 :
    ][: end - start]
