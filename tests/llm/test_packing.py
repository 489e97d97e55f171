"""Tests for tokenization and both sequence packing strategies."""

import io
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from grainbook.llm.packing import pack_sequences, place
from grainbook.llm.queries import packed_pieces, token_matrix_segments
from grainbook.llm.token_matrices import (
    best_fit_decreasing,
    unpack_token_matrices,
    write_token_matrices,
)
from grainbook.llm.tokens import Encoder, Piece, Vocabulary
from tests.llm.corpora import Doc, read_sample_docs

_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "a",
    "the",
    "é",
    "🌾",
    "7",
    "'",
    "'s",
    "!",
    "<|endoftext|>",
]
_FRAGMENTS += ["\r", ".", "×", "Ж", "\u0301", "\x1c"]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(Vocabulary().read())


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(Vocabulary().read())


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def make_pieces(sizes: list[int]) -> list[Piece]:
    return [Piece(doc_id, 0, size, np.zeros(size)) for doc_id, size in enumerate(sizes)]


def get_sequence_fill(pieces: list, length: int) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous and fit within `length`."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == end_offsets[piece.sequence_id]
            and 0 < piece.length <= length - piece.offset
        )
        end_offsets[piece.sequence_id] += piece.length
    return list(end_offsets.values())


def assert_round_trip(pieces: list, docs: list[Doc], tokenizer: Tokenizer) -> None:
    """Assert that every input token appears exactly once, with the correct document ID and position."""
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, *entry)
        for piece in pieces
        for entry in enumerate(
            np.frombuffer(piece.token_ids, "<u4").tolist(), piece.start
        )
    )
    encoded = ((doc.doc_id, encode_text(tokenizer, doc.text)) for doc in docs)
    assert actual == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in encoded
        for entry in enumerate(ids)
    )


@settings(deadline=None, max_examples=1500)
@given(
    st.lists(st.lists(st.sampled_from(_FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_distinct_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert [[*ids, 1] for ids in encoder.encode(pa.array(texts))] == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_packing_with_custom_tokenizer(table, docs):
    vocabulary = Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    assert_round_trip(
        pack_sequences(table(docs), vocabulary).collect(),
        docs,
        Tokenizer.from_file(vocabulary.path),
    )


@given(st.lists(st.integers(1, 12), max_size=60))
def test_placement_minimizes_sum_of_squares(sizes):
    fills = {}

    def sum_of_squares_after(window: int | None, size: int) -> int:
        level_counts = Counter((fills | {window: fills.get(window, 0) + size}).values())
        return sum(count**2 for level, count in level_counts.items() if level < 12)

    for size, (_, window, offset) in zip(
        sizes, place(make_pieces(sizes), 12, None), strict=True
    ):
        candidates = [
            None,
            *(candidate for candidate, fill in fills.items() if fill + size <= 12),
        ]
        best = min(
            candidates,
            key=lambda candidate: (
                sum_of_squares_after(candidate, size),
                -fills.get(candidate, 0),
            ),
        )
        assert offset == fills.get(window, 0) == fills.get(best, 0)
        fills[window] = offset + size


def test_splitting_trailing_documents_fills_gaps():
    rng = random.Random(3)
    documents = make_pieces([rng.randrange(1100, 1400) for _ in range(200)])
    window_counts = {
        min_cut: len({window for _, window, _ in place(documents, 2048, min_cut)})
        for min_cut in (None, 32)
    }
    assert window_counts[None] == 200
    assert (
        window_counts[32]
        <= sum(document.doc_tokens for document in documents) / 2048 + 2
    )


@given(st.lists(st.integers(1, 40), max_size=60), st.integers(1, 17))
def test_best_fit_decreasing_matches_linear_search(sizes, length):
    fills = []
    for size in sorted(
        (
            min(length, size - start)
            for size in sizes
            for start in range(0, size, length)
        ),
        reverse=True,
    ):
        best_fill = max((fill for fill in fills if fill + size <= length), default=0)
        fills = [*(Counter(fills) - Counter([best_fill])).elements(), best_fill + size]
    rows = best_fit_decreasing(make_pieces(sizes), length)
    assert sorted(sum(len(piece.ids) for piece in row) for row in rows) == sorted(fills)


def test_packing_round_trips_edge_case_documents(table, docs, tokenizer, any_scale):
    pieces = pack_sequences(table(docs), length=300).collect()
    get_sequence_fill(pieces, 300)
    assert_round_trip(pieces, docs, tokenizer)


def test_token_matrices_round_trip_edge_case_documents(
    table, docs, tokenizer, target, any_scale
):
    pieces = unpack_token_matrices(
        write_token_matrices(table(docs), target, length=300, pad_id=9)
    ).collect()
    get_sequence_fill(pieces, 300)
    assert_round_trip(pieces, docs, tokenizer)
    assert all(piece.start % 300 == 0 for piece in pieces)

    for matrix in pq.read_table(target).to_pylist():
        input_ids, position_ids = (
            np.load(io.BytesIO(matrix[name])) for name in ("input_ids", "position_ids")
        )
        assert input_ids.dtype == np.uint16 and input_ids.shape == (
            len(matrix["cu_seqlens"]),
            300,
        )
        for ids, positions, bounds in zip(
            input_ids, position_ids, matrix["cu_seqlens"], strict=True
        ):
            expected_positions = [
                position for size in np.diff(bounds) for position in range(size)
            ]
            assert positions.tolist() == expected_positions + [0] * (300 - bounds[-1])
            assert (ids[bounds[-1] :] == 9).all()


def test_empty_input(table, target):
    assert pack_sequences(table([])).isEmpty()
    assert unpack_token_matrices(write_token_matrices(table([]), target)).isEmpty()


@pytest.mark.parametrize("query", [packed_pieces, token_matrix_segments])
def test_sample_corpus_is_packed_losslessly_with_little_padding(
    spark, sample, tokenizer, query
):
    ids_by_doc = {
        doc.doc_id: np.array(encode_text(tokenizer, doc.text), "<u4")
        for doc in read_sample_docs(sample)
    }
    pieces = query(spark, sample).orderBy("start").collect()
    offsets = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            offsets[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : offsets[piece.doc_id]]
        )
    assert offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert np.mean(get_sequence_fill(pieces, 2048)) > 0.99 * 2048
