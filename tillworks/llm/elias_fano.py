"""Compact integer sequences with vectorised, in-place random access.

Each is stored as a single array of 64-bit words, so it can be memory-mapped from a file.
"""

import numpy as np

from tillworks.llm.arrays import segment_bounds, sliding_uint64_view

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = _BYTE_LSB_MASK << 7
# Lookup table: entry 8 * byte + n is the position of the byte's n-th set bit.
_BYTE_BITS_TABLE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_NTH_SET_BIT = np.argsort(1 - _BYTE_BITS_TABLE, axis=1, kind="stable").ravel()


class PackedIntegers:
    """Frame-of-reference bit-packed integers, up to 56 bits each. A two-word header holds the width and minimum."""

    def __init__(self, words: np.ndarray):
        self.width, self._least = words[:2].view(np.int64).tolist()
        self._bytes = sliding_uint64_view(words[2:].view(np.uint8))

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Pack signed 64-bit ``values`` into an array of words."""
        min_value = int(values.min()) if len(values) else 0
        values = (values - min_value).view(np.uint64)
        width = int(values.max(initial=0)).bit_length()
        bit_offset = np.arange(len(values)) * width + 128
        word_idx = bit_offset >> 6
        shift = (bit_offset & 63).view(np.uint64)
        words = np.zeros(len(values) * width // 64 + 4, np.uint64)
        words[:2] = np.array([width, min_value]).view(np.uint64)
        np.add.at(words, word_idx, values << shift)
        np.add.at(words, word_idx + 1, values >> 1 >> (63 - shift))
        return words

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offset = indices * self.width
        return (
            self._bytes[bit_offset >> 3].view(np.int64) >> (bit_offset & 7)
            & ((1 << self.width) - 1)
        ) + self._least


class EliasFano:
    """A non-decreasing sequence of ``n`` values up to ``u``, encoded in about ``2 + log2(u / n)`` bits each.

    The low bits of each value are bit-packed. The high bits are unary-coded: value ``i`` sets bit
    ``i + high``, so the ``i``-th one gives its high part and the ``h``-th zero ends the bucket with high part ``h``.
    """

    def __init__(self, words: np.ndarray):
        self._low_bits, self._last_high, num_unary_words = words[:3].tolist()
        self._unary = words[3 : 3 + num_unary_words]
        self._lows = PackedIntegers(words[3 + num_unary_words :])
        self._ones_before = segment_bounds(np.bitwise_count(self._unary))
        self._zeros_before = 64 * np.arange(num_unary_words + 1) - self._ones_before

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode ``values`` as an array of words. The input must be non-empty and non-negative."""
        num_low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        highs = values >> num_low_bits
        bits = np.zeros((len(values) + highs[-1] + 2 + 63) // 64 * 64, bool)
        bits[highs + np.arange(len(values))] = True
        unary = np.packbits(bits, bitorder="little").view(np.uint64)
        header = np.array([num_low_bits, highs[-1], len(unary)], np.uint64)
        return np.concatenate(
            (header, unary, PackedIntegers.encode(values & ((1 << num_low_bits) - 1)))
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._select(indices, ones=True) - indices
        ) << self._low_bits | self._lows[indices]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (the length if none) and an exact-match mask."""
        high = np.minimum(targets >> self._low_bits, self._last_high + 1)
        low = targets & ((1 << self._low_bits) - 1)
        start = np.where(
            high > 0, self._select(np.maximum(high - 1, 0), ones=False) - high + 1, 0
        )
        stop = self._select(high, ones=False) - high
        is_match = np.zeros(len(targets), bool)
        active = np.flatnonzero(start < stop)
        while len(active):
            left, right = start[active], stop[active]
            middle = (left + right) >> 1
            diff = self._lows[middle] - low[active]
            is_match[active[diff == 0]] = True
            start[active] = left = np.where(diff < 0, middle + 1, left)
            stop[active] = right = np.where(diff < 0, right, middle)
            active = active[left < right]
        return start, is_match

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position of the one or zero at each rank: find its word, then its byte by SWAR popcounts."""
        rank_index = self._ones_before if ones else self._zeros_before
        word_idx = np.searchsorted(rank_index, ranks, "right") - 1
        bits = self._unary[word_idx] if ones else ~self._unary[word_idx]
        rank = (ranks - rank_index[word_idx]).view(np.uint64)
        prefix_counts = (
            np.bitwise_count(bits.view(np.uint8)).view(np.uint64) * _BYTE_LSB_MASK
        )
        shift = (
            np.bitwise_count(
                ((rank * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - prefix_counts)
                & _BYTE_MSB_MASK
            ).astype(np.uint64)
            << 3
        )
        rank -= prefix_counts << 8 >> shift & 0xFF
        return (
            (word_idx << 6)
            + shift.view(np.int64)
            + _NTH_SET_BIT[((bits >> shift & 0xFF) << 3 | rank).view(np.int64)]
        )
