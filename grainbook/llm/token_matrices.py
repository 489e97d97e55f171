"""Write documents as token id matrices that a trainer can load directly.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024). Only documents longer than a row are
split. Pieces are packed by best-fit decreasing, using a segment tree over the free capacities to find each piece's row
in logarithmic time. Each task packs its own documents, a few thousand at a time, so packing needs no shuffle.
"""

import io
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from grainbook.llm import corpus
from grainbook.llm.arrays import sizes_to_offsets
from grainbook.llm.batches import Batches, map_batches
from grainbook.llm.tokens import PIECE_SCHEMA, Piece, Vocabulary, map_tokens, piece_rows
from grainbook.sources.folders import as_pattern

MATRIX_TOKENS = 1 << 19
GROUPS_PER_BATCH = 4

MATRIX_SCHEMA = (
    "first_sequence_id long, input_ids binary, position_ids binary, cu_seqlens array<array<int>>, "
    "segments array<array<struct<doc_id: long, start: long, doc_tokens: long>>>"
)
_SEGMENT_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("doc_id", "start", "doc_tokens")]
)


class CapacityTree:
    """Segment tree of open rows by free capacity. Each node stores the largest capacity of any row in its subtree."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, row: int, capacity: int) -> None:
        self._rows[capacity].append(row)
        self._update(capacity)

    def take_best_fit(self, size: int) -> tuple[int, int] | None:
        """Pop a row with the smallest capacity that fits ``size``. Return ``(row, capacity)``, or None if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        capacity = node - self._leaves
        row = self._rows[capacity].pop()
        self._update(capacity)
        return row, capacity

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._rows[capacity] else 0
        while node := node // 2:
            self._largest[node] = self._largest[2 * node + 1] or self._largest[2 * node]


def best_fit_decreasing(documents: Iterable[Piece], length: int) -> list[list[Piece]]:
    """Pack documents into rows of at most ``length`` tokens. Pieces of equal size are placed in input order."""
    pieces = []
    for remainder in documents:
        while len(remainder.ids):
            piece, remainder = remainder.cut(length)
            pieces.append(piece)
    rows, open_rows = [], CapacityTree(length)
    for piece in sorted(pieces, key=lambda piece: -len(piece.ids)):
        row, capacity = open_rows.take_best_fit(len(piece.ids)) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        open_rows.add(row, capacity - len(piece.ids))
    return rows


def _to_npy_bytes(matrix: np.ndarray) -> bytes:
    np.save(buffer := io.BytesIO(), matrix)
    return buffer.getvalue()


def _build_matrix_batch(
    first_id: int, rows: Sequence[list[Piece]], length: int, pad_value: np.generic
) -> pa.RecordBatch:
    input_ids = np.full((len(rows), length), pad_value)
    position_ids = np.zeros((len(rows), length), np.min_scalar_type(length - 1))
    positions = np.arange(length, dtype=position_ids.dtype)
    cu_seqlens = [
        sizes_to_offsets([len(piece.ids) for piece in row]).tolist() for row in rows
    ]
    for row_index, (row, bounds) in enumerate(zip(rows, cu_seqlens)):
        for piece, start, stop in zip(row, bounds, bounds[1:]):
            input_ids[row_index, start:stop] = piece.ids
            position_ids[row_index, start:stop] = positions[: stop - start]
    segments = [
        [(piece.doc_id, piece.start, piece.doc_tokens) for piece in row] for row in rows
    ]
    return pa.record_batch(
        {
            "first_sequence_id": [first_id],
            "input_ids": [_to_npy_bytes(input_ids)],
            "position_ids": [_to_npy_bytes(position_ids)],
            "cu_seqlens": pa.array([cu_seqlens], pa.list_(pa.list_(pa.int32()))),
            "segments": pa.array([segments], pa.list_(pa.list_(_SEGMENT_TYPE))),
        }
    )


def write_token_matrices(
    docs: DataFrame,
    output_path: str,
    vocabulary: Vocabulary = Vocabulary(),
    *,
    length: int = 2048,
    pad_id: int = 0,
) -> DataFrame:
    """Write a new Parquet table with one row per matrix, and return it.

    - ``input_ids``: an ``.npy`` array of shape (sequences, ``length``), in the smallest unsigned dtype for all ids
    - ``position_ids``: an ``.npy`` array of the same shape, which restarts at 0 in each segment and is 0 on padding
    - ``cu_seqlens``: for each sequence, the start offsets of its segments and of its padding
    - ``segments``: for each segment, its ``doc_id``, its token offset in the document and the document's token count
    - ``first_sequence_id``: the id of the first sequence; the rest are numbered consecutively

    Every token of every row of ``docs`` is written exactly once, including duplicate rows. A null or empty text
    produces only the EOS token. Other columns are ignored.
    """
    max_token_id = max(
        *Tokenizer.from_str(vocabulary.read()).get_vocab().values(),
        vocabulary.end_id,
        pad_id,
    )
    pad_value = np.min_scalar_type(max_token_id).type(pad_id)
    rows_per_matrix = max(MATRIX_TOKENS // length, 1)

    def pack_partition(doc_groups: Iterator[list[Piece]]) -> Batches:
        sequence_id = TaskContext.get().partitionId() << 32
        for documents in map(
            chain.from_iterable, batched(doc_groups, GROUPS_PER_BATCH)
        ):
            for rows in batched(
                best_fit_decreasing(documents, length), rows_per_matrix
            ):
                yield _build_matrix_batch(sequence_id, rows, length, pad_value)
                sequence_id += len(rows)

    map_tokens(
        corpus.repartition_if_small(docs), vocabulary, pack_partition, MATRIX_SCHEMA
    ).write.options(**corpus.LARGE_ROW_WRITE_OPTIONS).parquet(output_path)
    return docs.sparkSession.read.schema(MATRIX_SCHEMA).parquet(as_pattern(output_path))


def unpack_token_matrices(matrices: DataFrame) -> DataFrame:
    """Unpack token matrices into one row per segment, with the same schema as the output of ``pack_sequences``."""

    def unpack_matrix(matrix: dict) -> pa.RecordBatch:
        sequences = zip(
            np.load(io.BytesIO(matrix["input_ids"])),
            matrix["cu_seqlens"],
            matrix["segments"],
        )
        return piece_rows(
            [
                (Piece(**segment, ids=ids[start:stop]), sequence_id, start)
                for sequence_id, (ids, bounds, segments) in enumerate(
                    sequences, matrix["first_sequence_id"]
                )
                for segment, start, stop in zip(segments, bounds, bounds[1:])
            ]
        )

    def unpack_batches(batches: Batches) -> Batches:
        return (
            unpack_matrix(matrix) for batch in batches for matrix in batch.to_pylist()
        )

    return map_batches(matrices.drop("position_ids"), unpack_batches, PIECE_SCHEMA)
