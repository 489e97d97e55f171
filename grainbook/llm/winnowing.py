"""Fingerprint documents to detect and locate shared passages.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (SIGMOD 2003). Every
n-gram of ``gram`` code points is hashed, and the rightmost minimum of each sliding window of ``window`` hashes is
selected. Two texts that share a passage of ``gram + window - 1`` code points therefore share a hash from it, while
matches shorter than ``gram`` are ignored. Documents are processed independently, so no shuffle is needed.
"""

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainbook.llm.arrays import (
    POSITION_BITS,
    ngram_hashes,
    sizes_to_offsets,
    rightmost_minima,
    run_starts,
)
from grainbook.llm.batches import to_list_array, limit_arrow_batch_size

_FINGERPRINT_SCHEMA = "struct<hashes: array<long>, positions: array<int>, code: string>"
_CODE_ENTRY = np.dtype([("hash", ">i8"), ("position", ">i4")])


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters. The defaults detect all shared passages of 64 code points and keep about 1 hash in 25."""

    gram: int = 16
    window: int = 49

    def __post_init__(self):
        if self.gram < 1 or not 1 <= self.window <= 1 << POSITION_BITS:
            raise ValueError(
                f"gram must be positive, and window between 1 and {1 << POSITION_BITS}"
            )

    def select(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's selected 48-bit hashes and the zero-based positions of their n-grams.

        A text shorter than an n-gram is treated as one n-gram, and a text shorter than a window as one window.
        """
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        hashes = ngram_hashes(code_points, min(self.gram, max(len(code_points), 1)))
        min_positions = rightmost_minima(hashes, min(self.window, len(hashes)))
        positions = min_positions[run_starts(min_positions)]
        return (hashes[positions] >> POSITION_BITS).view(np.int64), positions.astype(
            np.int32
        )

    def fingerprint(self, text: Column | str) -> Column:
        """Return a struct column with the text's ``hashes``, their ``positions``, and a base64 ``code`` of both."""

        @F.arrow_udf(_FINGERPRINT_SCHEMA)
        def winnow(texts: pa.Array) -> pa.Array:
            hashes, positions = zip(*map(self.select, texts.to_pylist()))
            sizes = np.array([len(doc_hashes) for doc_hashes in hashes])
            hashes, positions, offsets = (
                np.concatenate(hashes),
                np.concatenate(positions),
                sizes_to_offsets(sizes),
            )
            entries = np.asarray(np.rec.fromarrays([hashes, positions], _CODE_ENTRY))
            codes = [
                base64.b64encode(entries[start:stop].tobytes())
                for start, stop in zip(offsets, offsets[1:])
            ]
            fields = [
                to_list_array(hashes, sizes),
                to_list_array(positions, sizes),
                pa.array(codes, pa.string()),
            ]
            return pa.StructArray.from_arrays(fields, ["hashes", "positions", "code"])

        return winnow(F.coalesce(F.make_valid_utf8(text), F.lit("")))


def with_fingerprints(
    docs: DataFrame, *text_columns: str, winnowing: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Add or replace a ``<name>_fingerprint`` column for each of ``text_columns`` (default: ``text``).

    Identical texts have identical fingerprints. A null or empty text has an empty fingerprint.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumns(
        {
            f"{name}_fingerprint": winnowing.fingerprint(name)
            for name in text_columns or ["text"]
        }
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    a, b = left["hashes"], right["hashes"]
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))),
        F.lit(1.0),
    )
