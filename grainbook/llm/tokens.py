"""Document tokenization, and the output schema shared by the sequence packers."""

import os
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from grainbook.llm import corpus
from grainbook.llm.arrays import sizes_to_offsets
from grainbook.llm.batches import (
    Batches,
    to_binary_array,
    rechunk_batches,
    flatten_binary,
    map_batches,
)

TOKENIZE_BYTES = 3 << 20
WORD_CACHE_BYTES = 32 << 20

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"

_WORDS_PER_CALL = 256

# Character class of each byte, with the visible classes last. A non-ASCII byte can't be classified on its own.
_UNKNOWN, _BLANK, _OTHER, _LETTER, _STOP = range(5)
_BYTE_CLASSES = np.full(256, _UNKNOWN, np.uint8)
_BYTE_CLASSES[list(b" \t\r\n")] = _BLANK
_BYTE_CLASSES[list((string.digits + string.punctuation).encode())] = _OTHER
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(b".,;:!?")] = _STOP
# Two-byte UTF-8 characters with a lead byte in this range are never whitespace.
_FIRST_VISIBLE_LEAD = 0xC3
_LAST_VISIBLE_LEAD = 0xDF


@dataclass(frozen=True)
class Vocabulary:
    """The path of a ``tokenizers`` JSON file, and the EOS token id appended to each document.

    The path defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``. The file is only needed on the driver.
    """

    path: str | None = None
    end_id: int = 1

    def read(self) -> str:
        return Path(
            self.path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        ).read_text("utf-8")


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids from offset ``start``. May cover the whole document."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def piece_rows(placed: list[tuple[Piece, int, int]]) -> pa.RecordBatch:
    """Build a ``PIECE_SCHEMA`` batch from (piece, sequence id, offset) tuples. Token ids are little-endian uint32."""
    pieces, sequence_ids, offsets = zip(*placed)
    doc_ids, starts, doc_tokens, ids = zip(*pieces)
    lengths = np.array([len(piece_ids) for piece_ids in ids])
    int_columns = (doc_ids, starts, lengths, doc_tokens, sequence_ids, offsets)
    token_ids = to_binary_array(np.concatenate(ids, dtype="<u4"), lengths)
    columns = [*(pa.array(column, pa.int64()) for column in int_columns), token_ids]
    return pa.record_batch(
        columns, [column.split()[0] for column in PIECE_SCHEMA.split(", ")]
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Mark a subset of the offsets where byte-level BPE always starts a new token, regardless of context.

    These are before whitespace that follows a visible character, before any of ``.,;:!?`` that follows a letter, and
    after a line feed between two visible characters.
    """
    classes = _BYTE_CLASSES.take(data)
    is_visible = classes >= _OTHER
    is_visible[1:] |= (data[:-1] >= _FIRST_VISIBLE_LEAD) & (
        data[:-1] <= _LAST_VISIBLE_LEAD
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_visible[:-1] & (classes[1:] == _BLANK) | (
        classes[:-1] == _LETTER
    ) & (classes[1:] == _STOP)
    is_start[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    return is_start


class Encoder:
    """Tokenizer wrapper that produces the same token ids as encoding each text in full.

    For byte-level BPE, texts are split into words and each word's token ids are cached, which is several times faster.
    Other tokenizers encode the full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        vocabulary = tokenizer.get_vocab()
        added_bytes = [
            np.frombuffer(token.content.encode(), np.uint8)
            for token in added_tokens.values()
        ]
        self._goes_by_words = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(char in vocabulary for char in pre_tokenizer.alphabet())
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens.values()
            )
            and all(
                np.isin(_BYTE_CLASSES[token], (_OTHER, _LETTER)).all()
                for token in added_bytes
            )
        )
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._token_bytes[list(added_tokens)] = [len(token) for token in added_bytes]
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if not self._goes_by_words:
            return self._one_by_one(texts)
        data, sizes = flatten_binary(texts, np.uint8)
        is_boundary = _word_starts(data)
        text_starts = sizes_to_offsets(sizes)
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, np.diff(boundaries)).dictionary_encode()
        ids, token_counts = flatten_binary(
            self._recalled(words.dictionary).take(words.indices), np.uint32
        )
        return np.split(
            ids,
            sizes_to_offsets(token_counts)[
                np.searchsorted(boundaries, text_starts[1:-1])
            ],
        )

    def _recalled(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding any cache misses.

        New words are cached while there is capacity, so frequent words are cached early.
        """
        matches = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())
        is_cache_miss = cache_indices < 0
        new_words = words.filter(is_cache_miss)
        cache_indices[is_cache_miss] = len(self._known_words) + np.arange(
            len(new_words)
        )
        all_ids = pa.concat_arrays([self._known_ids, self._of_words(new_words)])
        if all_ids.nbytes + self._known_words.nbytes < WORD_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                all_ids,
            )
        return all_ids.take(cache_indices)

    def _one_by_one(self, texts: pa.Array) -> list[np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        return [
            np.array(encode([text.as_py()], add_special_tokens=False)[0].ids, np.uint32)
            for text in texts
        ]

    def _of_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes.

        Adjacent words are batched into one tokenizer call when a token boundary between them is guaranteed.
        """
        data, sizes = flatten_binary(words, np.uint8)
        starts = sizes_to_offsets(sizes)
        is_chunk_start = ~_word_starts(data)[starts]
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = to_binary_array(data, np.diff(starts[is_chunk_start])).cast(
            pa.string()
        )
        ids = np.concatenate([np.empty(0, np.uint32), *self._one_by_one(chunks)])
        return to_binary_array(
            ids,
            np.diff(np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), starts)),
        )


def map_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    func: Callable[[Iterator[list[Piece]]], Batches],
    schema: str,
) -> DataFrame:
    """Call ``func`` once per partition with its tokenized documents in groups of bounded size, without a shuffle.

    Rows are sorted within each partition first, so the order is deterministic across task retries.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary.read())
    eos = np.array([vocabulary.end_id], np.uint32)
    max_bytes = TOKENIZE_BYTES

    def tokenize_batches(batches: Batches) -> Iterator[list[Piece]]:
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in rechunk_batches(batches, max_bytes):
            encoded = zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]))
            yield [
                Piece(doc_id, 0, len(ids) + 1, np.concatenate((ids, eos)))
                for doc_id, ids in encoded
            ]

    sorted_docs = docs.select(corpus.doc_id(), corpus.text()).sortWithinPartitions(
        "doc_id", "text"
    )
    return map_batches(
        sorted_docs, lambda batches: func(tokenize_batches(batches)), schema
    )
