"""Elias-Fano coding: about 2 + log2(mean gap) bits per sorted integer (Elias, 1974; Vigna, 2013)."""

from dataclasses import dataclass

import numpy as np

# Sampling interval of the select index, which stores the position of every n-th set high bit.
ONES_PER_SAMPLE = 256

# Header fields: number of values, low bits per value, and size of the high bit vector in bytes.
_HEADER_DTYPE = np.dtype(("<u4", 3))
_SAMPLE_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class EliasFano:
    """A compressed non-decreasing sequence of fewer than 2^30 unsigned 64-bit values.

    The low bits of each value are stored verbatim. The high part ``h`` of value ``i`` sets bit
    ``h + i`` of a bit vector, so a select query for the ``i``-th set bit recovers ``h``.
    """

    n_values: int
    low_width: int
    samples: np.ndarray
    high: np.ndarray
    low: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.uint64)
        if len(values) >= 1 << 30 or np.any(values[1:] < values[:-1]):
            raise ValueError("expected fewer than 2^30 values in ascending order")
        mean_gap = int(values[-1]) // len(values) if len(values) else 0
        low_width = max(mean_gap.bit_length() - 1, 0)
        positions = (values >> low_width).astype(np.int64) + np.arange(len(values))
        high = np.zeros(positions.max(initial=-1) + 1, np.uint8)
        high[positions] = 1
        low = _bits(values.astype("<u8").view(np.uint8)).reshape(-1, 64)[:, :low_width]
        samples = positions[::ONES_PER_SAMPLE].astype(_SAMPLE_DTYPE)
        return cls(len(values), low_width, samples, _pack_bits(high), _pack_bits(low))

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Deserialize the output of :meth:`to_bytes` without decoding any values."""
        raw = np.frombuffer(data, np.uint8)
        n_values, low_width, high_bytes = np.frombuffer(data, _HEADER_DTYPE, 1)[
            0
        ].tolist()
        sample_bytes = -(-n_values // ONES_PER_SAMPLE) * _SAMPLE_DTYPE.itemsize
        section_offsets = np.cumsum([_HEADER_DTYPE.itemsize, sample_bytes, high_bytes])
        _, samples, high, low = np.split(raw, section_offsets)
        return cls(n_values, low_width, samples.view(_SAMPLE_DTYPE), high, low)

    def to_bytes(self) -> bytes:
        header = np.array(
            [self.n_values, self.low_width, len(self.high)], _HEADER_DTYPE.base
        )
        return b"".join(
            part.tobytes() for part in (header, self.samples, self.high, self.low)
        )

    def values(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``[start, stop)``, in time proportional to their count."""
        stop = min(stop, self.n_values)
        if start >= stop:
            return np.empty(0, np.uint64)
        high = self._select(start, stop) - np.arange(start, stop)
        start_bit = start * self.low_width
        stop_bit = stop * self.low_width
        low_bits = _bits(self.low[start_bit // 8 : stop_bit // 8 + 1])[start_bit % 8 :][
            : stop_bit - start_bit
        ]
        padded = np.zeros((stop - start, 64), np.uint8)
        padded[:, : self.low_width] = low_bits.reshape(stop - start, self.low_width)
        return high.astype(np.uint64) << self.low_width | _pack_bits(padded).view("<u8")

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Locate the set high bits with ranks ``[start, stop)`` by scanning between two samples."""
        start_sample = start // ONES_PER_SAMPLE
        stop_sample = -(-stop // ONES_PER_SAMPLE)
        start_bit = int(self.samples[start_sample])
        stop_bit = (
            int(self.samples[stop_sample])
            if stop_sample < len(self.samples)
            else 8 * len(self.high)
        )
        positions = (
            np.flatnonzero(
                _bits(self.high[start_bit // 8 : stop_bit // 8 + 1])[start_bit % 8 :]
            )
            + start_bit
        )
        return positions[start % ONES_PER_SAMPLE :][: stop - start]


def _bits(data: np.ndarray) -> np.ndarray:
    return np.unpackbits(data, bitorder="little")


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")
