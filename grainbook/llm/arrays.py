"""NumPy helpers for hashing, run detection and segmented arrays."""

import numpy as np

# An odd base for polynomial hashes modulo 2 ** 64, and the two multipliers of the SplitMix64 finalizer.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Sliding-window minima ignore this many low hash bits, using them to store the position in the window instead.
POSITION_BITS = 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def ngram_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` consecutive symbols.

    Uses the Karp-Rabin rolling hash followed by ``mix64``. All positions are computed at once by doubling the width.
    """
    symbols = symbols.astype(np.uint64, copy=False)
    hashes, width = symbols, 1
    for bit in f"{length:b}"[1:]:
        hashes = hashes[:-width] * pow(_HASH_BASE, width, 1 << 64) + hashes[width:]
        width = 2 * width
        if bit == "1":
            hashes = hashes[:-1] * _HASH_BASE + symbols[width:]
            width = width + 1
    return mix64(hashes + pow(_HASH_BASE, length, 1 << 64))


def rightmost_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, choosing the rightmost on ties."""
    minima = hashes >> POSITION_BITS << POSITION_BITS
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step] + step, minima[step:])
        width = width + step
    offsets_from_end = (minima & ((1 << POSITION_BITS) - 1)).view(np.int64)
    return np.arange(window_size - 1, window_size - 1 + len(minima)) - offsets_from_end


def sort_with_indices(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes in ascending order, along with their stable ``argsort``.

    Packing the indices into the low bits and sorting is faster than ``argsort``, and rarely needs a second pass.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    hashes = hashes.take(order)
    if (hashes[1:] >= hashes[:-1]).all():
        return hashes, order
    fixup_order = np.argsort(hashes, kind="stable")
    return hashes[fixup_order], order[fixup_order]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the sizes of contiguous segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    values = np.repeat(starts - offsets[:-1], sizes)
    values += np.arange(offsets[-1])
    return values
