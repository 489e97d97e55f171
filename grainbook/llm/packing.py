"""Pack documents into training sequences using online sum-of-squares bin packing.

Based on Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (JACM, 2006). An array counts the open windows
(bins) at each fill level, and each document is placed to minimize the sum of the squared counts. This keeps windows
open at many levels, so later documents tend to find an exact fit. Each partition is packed independently.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched, chain

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from grainbook.llm import corpus
from grainbook.llm.batches import Batches
from grainbook.llm.tokens import PIECE_SCHEMA, Piece, Vocabulary, map_tokens, piece_rows

LOOKAHEAD_TOKENS = 2_000_000

_PIECES_PER_BATCH = 500


class OpenWindows:
    """The partially filled windows of a stream, indexed by fill level."""

    def __init__(self, length: int, first_id: int = 0):
        self._length, self._next_id = length, first_id
        self._counts = np.zeros(length + 1, np.int64)
        self._ids: list[list[int]] = [[] for _ in range(length)]
        self._gaps = np.arange(length, -1, -1)

    def room(self, min_gap: int) -> int:
        """Return the total free capacity of windows that can hold at least ``min_gap`` more tokens."""
        levels = slice(max(self._length - min_gap + 1, 0))
        return int(self._counts[levels] @ self._gaps[levels])

    def widest_gap(self) -> int:
        return self._length - int(np.argmax(self._counts > 0))

    def best_level(self, size: int, may_open: bool = True) -> int:
        """Return the fill level at which adding ``size`` tokens minimizes the sum of squares.

        Ties go to the highest level. Level 0 means a new window. Empty and full windows are excluded from the sum.
        """
        source_counts = self._counts[: self._length - size + 1]
        target_counts = self._counts[size:]
        delta = np.where(
            source_counts > 0, 2 * (target_counts - source_counts) + 2, np.inf
        )
        delta[0] = 2 * target_counts[0] + 1 if may_open else np.inf
        delta[-1] -= 1
        return len(delta) - 1 - int(np.argmin(delta[::-1]))

    def fill(self, level: int, size: int) -> int:
        """Add ``size`` tokens to a window at the given fill level and return the window id."""
        if level:
            window_id = self._ids[level].pop()
            self._counts[level] -= 1
        else:
            window_id, self._next_id = self._next_id, self._next_id + 1
        if level + size < self._length:
            self._ids[level + size].append(window_id)
            self._counts[level + size] += 1
        return window_id


def _with_lookahead_counts(documents: Iterable[Piece]) -> Iterator[tuple[Piece, int]]:
    """Yield each document with the number of tokens that follow it in the lookahead buffer."""
    buffer, buffered_tokens = deque(), 0
    for document in chain(documents, [None]):
        if document is not None:
            buffer.append(document)
            buffered_tokens += len(document.ids)
        while buffer and (
            document is None or buffered_tokens - len(buffer[0].ids) > LOOKAHEAD_TOKENS
        ):
            buffered_tokens -= len(buffer[0].ids)
            yield buffer.popleft(), buffered_tokens


def place(
    documents: Iterable[Piece], length: int, min_cut: int | None, first_id: int = 0
) -> Iterator[tuple[Piece, int, int]]:
    """Pack a stream of documents into windows, yielding ``(piece, window_id, offset)`` tuples."""
    windows = OpenWindows(length, first_id)
    for remainder, lookahead_tokens in _with_lookahead_counts(documents):
        while len(remainder.ids):
            fill_gaps_only = (
                min_cut is not None
                and windows.room(min_cut) >= len(remainder.ids) + lookahead_tokens
            )
            piece, remainder = remainder.cut(
                windows.widest_gap() if fill_gaps_only else length
            )
            level = windows.best_level(len(piece.ids), may_open=not fill_gaps_only)
            yield piece, windows.fill(level, len(piece.ids)), level


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary = Vocabulary(),
    *,
    length: int = 2048,
    min_cut: int | None = 32,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``length`` tokens.

    Returns one row per document piece, with its ``token_ids`` and its position in a sequence. ``start`` is the piece's
    token offset in its document, and ``doc_tokens`` is the document's token count, including the EOS token. The pieces
    of a ``sequence_id`` are contiguous from ``offset`` 0.

    Documents longer than a sequence are split. Once the rest of a partition fits into the open gaps, no new windows
    are opened, and documents are also split to fill gaps of at least ``min_cut`` tokens. Pass None to pad these gaps
    instead. A null or empty text produces only the EOS token. Duplicate rows are each packed, and other columns are
    ignored.
    """

    def pack_partition(doc_groups: Iterator[list[Piece]]) -> Batches:
        placements = place(
            chain.from_iterable(doc_groups),
            length,
            min_cut,
            TaskContext.get().partitionId() << 32,
        )
        return map(piece_rows, batched(placements, _PIECES_PER_BATCH))

    return map_tokens(
        corpus.repartition_if_small(docs), vocabulary, pack_partition, PIECE_SCHEMA
    )
