"""Elias-Fano encoding of non-decreasing integers, with vectorized queries.

The low bits of each value are bit-packed. The high bits are unary-encoded: value i sets bit `high + i`.
This uses about 2 + log2(max_value / count) bits per value.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Number of queries per batch, chosen so that the intermediate arrays fit in the CPU cache.
QUERY_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence whose arrays may be views of a memory-mapped file.

    The low bits are always read in place. The two select indexes over the high bits are built lazily.
    """

    low_bits: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of non-negative 64-bit integers."""
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        lows = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8),
            axis=1,
            count=low_bits,
            bitorder="little",
        )
        unary = np.zeros(len(values) + (max_value >> low_bits) + 2, bool)
        unary[(values >> low_bits) + np.arange(len(values))] = True
        lows, highs = (np.packbits(bits, bitorder="little") for bits in (lows, unary))
        return cls(
            np.array([low_bits]),
            np.pad(lows, (0, 16 - len(lows) % 8)).view(np.uint64),
            highs,
        )

    def values_at(self, indexes: np.ndarray) -> np.ndarray:
        return self._high_parts[indexes].astype(np.int64) << self.low_bits[
            0
        ] | self._lows_at(indexes)

    def values(self) -> np.ndarray:
        return self.values_at(np.arange(len(self._high_parts)))

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        if len(targets) > QUERY_BATCH_SIZE:
            batch_results = map(
                self.successors,
                np.array_split(targets, len(targets) // QUERY_BATCH_SIZE + 1),
            )
            return tuple(map(np.concatenate, zip(*batch_results)))
        highs = np.minimum(targets >> self.low_bits[0], len(self._bucket_starts) - 2)
        indexes = self._bucket_starts[highs].astype(np.int64)
        is_match = np.zeros(len(targets), bool)
        bucket_sizes = self._bucket_starts[1:][highs] - indexes
        active = np.flatnonzero(bucket_sizes > 0)
        start = indexes[active]
        remaining = bucket_sizes[active]
        target_lows = targets[active] & ((1 << self.low_bits[0]) - 1)
        while len(active):
            half = remaining >> 1
            diff = self._lows_at(start + half) - target_lows
            is_below = diff < 0
            start = start + is_below * (half + 1)
            remaining = (remaining - is_below) >> 1
            indexes[active], is_match[active[diff == 0]] = start, True
            pending = np.flatnonzero(remaining > 0)
            active = active[pending]
            start = start[pending]
            remaining = remaining[pending]
            target_lows = target_lows[pending]
        return indexes, is_match

    @cached_property
    def _high_parts(self) -> np.ndarray:
        return _count_preceding_zeros(self.highs)

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        """The start index of each bucket of values with the same high bits. The last bucket is past the end."""
        return np.append(np.int32(0), _count_preceding_zeros(~self.highs))

    def _lows_at(self, indexes: np.ndarray) -> np.ndarray:
        offsets = indexes * self.low_bits[0]
        word_indexes = offsets >> 6
        shifts = (offsets & 63).view(np.uint64)
        bits = self.lows[word_indexes] >> shifts | self.lows[1:][word_indexes] << (
            64 - shifts
        )
        return bits.view(np.int64) & ((1 << self.low_bits[0]) - 1)


def _count_preceding_zeros(packed: np.ndarray) -> np.ndarray:
    """Return the number of zero bits before each set bit."""
    positions = np.flatnonzero(
        np.unpackbits(packed, bitorder="little").view(bool)
    ).astype(np.int32)
    return positions - np.arange(len(positions), dtype=np.int32)
