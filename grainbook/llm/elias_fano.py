"""Elias-Fano encoding of non-decreasing integers: about 2 + log2(mean gap) bits each, searchable without decoding.

The low bits of the values are packed contiguously. The high bits are unary-coded: a zero starts each bucket of equal
high bits, followed by a one for each value in the bucket. See Vigna, "Quasi-Succinct Indices" (WSDM 2013).
"""

import numpy as np

from grainbook.llm.arrays import sizes_to_offsets

_HEADER_WORDS = 3

# Lookup table of the set bit positions in each byte value, least significant first.
_SELECT_IN_BYTE = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, kind="stable"
).ravel()


def _word_count(num_bits: int) -> int:
    """Return the number of 64-bit words to allocate, with one for padding because reads load two adjacent words."""
    return num_bits // 64 + 2


def _pack_words(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, 8 * _word_count(bits.size) - len(packed))).view("<u8")


def encode(values: np.ndarray) -> np.ndarray:
    """Encode ``values`` as 64-bit words. The input must be non-empty, non-negative and non-decreasing."""
    count, max_value = len(values), int(values[-1])
    low_width = max((max_value // count).bit_length() - 1, 0)
    low_bits = np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(-1, 8),
        axis=1,
        count=low_width,
        bitorder="little",
    )
    high_bits = np.zeros(count + (max_value >> low_width) + 2, np.uint8)
    high_bits[(values >> low_width) + np.arange(1, count + 1)] = 1
    return np.concatenate(
        (
            np.array([count, low_width, max_value], "<u8"),
            _pack_words(low_bits),
            _pack_words(high_bits),
        )
    )


class _SelectIndex:
    """Index for select queries, which find the position of the n-th one (or zero) in a bit vector."""

    def __init__(self, words: np.ndarray, bit: int):
        self._words = words
        self._flip = np.uint64(0) if bit else ~np.uint64(0)
        self._before = sizes_to_offsets(np.bitwise_count(words ^ self._flip))

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        word_index = np.searchsorted(self._before, ranks, "right") - 1
        word = self._words[word_index] ^ self._flip
        rank = (ranks - self._before[word_index]).astype(np.uint8)
        bit_offset = np.zeros_like(rank)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            lower_popcount = np.bitwise_count(word.astype(half_dtype))
            in_upper_half = rank >= lower_popcount
            shift = in_upper_half * np.uint8(np.iinfo(half_dtype).bits)
            word = (word >> shift).astype(half_dtype)
            rank = rank - in_upper_half * lower_popcount
            bit_offset = bit_offset + shift
        return (
            (word_index << 6)
            + bit_offset
            + _SELECT_IN_BYTE[word.astype(np.intp) << 3 | rank]
        )


class EliasFano:
    """Zero-copy reader for the output of ``encode``. All lookups are vectorized."""

    def __init__(self, words: np.ndarray):
        self._count, self._width, self._last = words[:_HEADER_WORDS].tolist()
        self._low_words, high_words = np.split(
            words[_HEADER_WORDS:], [_word_count(self._count * self._width)]
        )
        self._select_zero = _SelectIndex(high_words, 0)
        self._select_one = _SelectIndex(high_words, 1)

    def __len__(self) -> int:
        return self._count

    def _low_bits(self, indexes: np.ndarray) -> np.ndarray:
        bit_offset = indexes * self._width
        word_index = bit_offset >> 6
        shift = (bit_offset & 63).view(np.uint64)
        window = self._low_words[word_index] >> shift | self._low_words[
            word_index + 1
        ] << 1 << (63 - shift)
        return window.view(np.int64) & ((1 << self._width) - 1)

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        return (
            self._select_one(indexes) - indexes - 1
        ) << self._width | self._low_bits(indexes)

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (``len(self)`` if none), and a mask of exact matches."""
        clamped = np.minimum(targets, self._last)
        bucket = clamped >> self._width
        target_low_bits = clamped & ((1 << self._width) - 1)
        start = self._select_zero(bucket) - bucket
        end = self._select_zero(bucket + 1) - bucket - 1
        active = np.flatnonzero(start < end)
        right = end[active]
        while len(active):
            left = start[active]
            middle = (left + right) >> 1
            is_below = self._low_bits(middle) < target_low_bits[active]
            start[active] = left = np.where(is_below, middle + 1, left)
            right = np.where(is_below, right, middle)
            still_active = np.flatnonzero(left < right)
            active = active[still_active]
            right = right[still_active]
        in_range = targets <= self._last
        return np.where(in_range, start, self._count), in_range & (start < end) & (
            self._low_bits(start) == target_low_bits
        )
