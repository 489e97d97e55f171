"""Process Arrow batches of documents within Spark tasks, in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from grainbook.llm.arrays import mix64, sizes_to_offsets, concat_ranges

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 4 << 20

_ROW_BYTES = 64
_PIECE_SALT = 0x9E3779B97F4A7C15
_UNUSED_BITS = np.arange(64, -1, -8).astype(np.uint64)
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches that Spark sends to Python at 8 MB, unless the session already sets a limit."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "8m")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, first releasing unused Arrow memory from the worker's earlier tasks."""

    def release_memory_and_apply(batches: Batches) -> Iterable[pa.RecordBatch]:
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return func(batches)

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(release_memory_and_apply, schema)


def rechunk_batches(batches: Batches, target_bytes: int = CHUNK_BYTES) -> Batches:
    """Rebatch rows, ending each batch with the row that brings its ``text`` size to at least ``target_bytes``."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch[start:stop])
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def flatten_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column with no nulls into one ``dtype`` array, plus each row's element count."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.empty(0, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a binary array from flat values and row sizes. This is the inverse of ``flatten_binary``."""
    offsets = pa.py_buffer(sizes_to_offsets(sizes) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(sizes), [None, offsets, pa.py_buffer(values)]
    ).cast(pa.binary())


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: a hash per distinct word, each word's dictionary index, and each text's word count."""

    hashes: np.ndarray
    sequence: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    words = tokens.filter(is_word).dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return TokenizedTexts(
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        ),
        words.indices.to_numpy(),
        np.bincount(
            pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
            minlength=len(texts),
        ),
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text word counts, tokenizing like ``split_words`` without the cost of a dictionary.

    A word's hash is the sum of its 8-byte blocks, each salted with its distance from the word's end and then mixed.
    """
    space, empty = (pa.scalar(text, texts.type) for text in (" ", ""))
    prefixed_bytes, sizes = flatten_binary(
        pc.binary_join_element_wise(empty, texts, space), np.uint8
    )
    data = np.append(prefixed_bytes, np.full(9, ord(" "), np.uint8))
    data += (data - ord("A") < 26).view(np.uint8) * (ord("a") - ord("A"))
    is_space = (data == ord(" ")) | (data - ord("\t") < 5)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(data) - 8, "<u8", data, offset=1, strides=1)

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = uint64_view[positions]
        blocks <<= _UNUSED_BITS.take(remaining_bytes, mode="clip")
        blocks += remaining_bytes.view(np.uint64) * _PIECE_SALT
        return mix64(blocks)

    hashes = hash_blocks(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_word_indices] - 1) >> 3
    word_indices = np.repeat(long_word_indices, extra_block_counts)
    offsets = 8 * concat_ranges(1, extra_block_counts)
    np.add.at(
        hashes,
        word_indices,
        hash_blocks(starts[word_indices] + offsets, lengths[word_indices] - offsets),
    )
    return hashes, np.diff(np.searchsorted(boundaries, sizes_to_offsets(sizes))) >> 1
