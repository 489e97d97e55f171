"""Compute and merge the Burrows-Wheeler transforms (BWTs) of small shards.

Based on Holt and McMillan, "Merging of multi-string BWTs with applications" (Bioinformatics, 2014), with the longest
common prefix (LCP) computation of Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm"
(SPIRE 2017). Sorting and merging are depth-limited, since suffix order beyond the match length does not affect results.
"""

from collections.abc import Sequence

import numpy as np

from grainbook.llm.arrays import sizes_to_segment_ids, run_starts

_BYTES_PER_KEY = 7


def transform(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rotations of ``text`` by their first ``depth`` bytes. Return the BWT and each rotation's offset."""
    keys = np.zeros(len(text), np.int64)
    width = _BYTES_PER_KEY
    for shift in range(width):
        keys = keys << 8 | np.roll(text, -shift)
    order = np.argsort(keys)
    while width < depth:
        keys[order] = np.cumsum(run_starts(keys[order]))
        keys = keys << 32 | np.roll(keys, -width)
        width = 2 * width
        order = np.argsort(keys)
    return text[order - 1], order


def apply_interleave(interleave: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Reorder values from concatenated shard order into the order of the merged BWT."""
    merged = np.empty_like(values)
    merged[np.argsort(interleave, kind="stable")] = values
    return merged


def merge(bwts: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the source shard of each row of the merged BWT, and its LCP with the previous row, capped at ``depth``.

    Reads only the BWTs and never compares suffixes directly. Each pass bucket-sorts the rows by their preceding byte,
    which extends the sorted prefix by one byte. Adjacent rows share the longer prefix if they fall in the same bucket
    and shared the shorter one.
    """
    preceding_bytes = np.concatenate(bwts)
    interleave = sizes_to_segment_ids([len(bwt) for bwt in bwts]).astype(
        np.min_scalar_type(len(bwts))
    )
    is_bucket_start = run_starts(np.sort(preceding_bytes, kind="stable"))
    interval_ids = np.zeros(len(preceding_bytes), np.int32)
    lcp = np.zeros(len(preceding_bytes), np.min_scalar_type(depth))
    for _ in range(depth):
        # For bytes, NumPy's stable sort is a single counting sort pass.
        order = np.argsort(apply_interleave(interleave, preceding_bytes), kind="stable")
        interleave = interleave.take(order)
        is_interval_start = run_starts(interval_ids.take(order)) | is_bucket_start
        lcp += ~is_interval_start
        np.cumsum(is_interval_start, out=interval_ids)
    return interleave, lcp
