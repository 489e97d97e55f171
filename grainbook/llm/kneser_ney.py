"""A distributed interpolated modified Kneser-Ney language model, with counts stored in DataFrames.

Smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998). A token's
probability given a context is ``discounted + backoff * lower``, where ``lower`` is the lower-order probability. Its log
is therefore log(lower) + log(backoff) + log(1 + discounted / (backoff * lower)). The second term depends on the context
and the third on the n-gram, and each is 0 when unseen. The model thus reduces to one weight per n-gram, and a text's
log probability to a join against these weights followed by a sum.

N-grams outnumber the training tokens, so they are counted and joined in packed batches (see ``blocks``). Their keys are
also larger than the text itself, so the model stores each weight at one position where its n-gram occurs in the text.
Training computes every n-gram weight of a training text, so it also sums them, and those texts can skip the join.
Training texts are tokenized once, then dictionary-encoded with a per-block vocabulary.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainbook.llm import corpus
from grainbook.llm.arrays import (
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    run_starts,
    sort_with_indices,
)
from grainbook.llm.batches import (
    Batches,
    to_list_array,
    rechunk_batches,
    hash_words,
    map_batches,
    split_words,
)
from grainbook.llm.blocks import Blocks, shard_count, assign_shards
from grainbook.llm.records import (
    MESSAGE_SCHEMA,
    compress_records,
    decompress_records,
    read_messages,
    reply_to_senders,
    route_to_shards,
)
from grainbook.operators.frames import summarize, union_all
from grainbook.operators.joins import lookup
from grainbook.sources.scratch import temporary_results

# Weights are fixed-point log10 values (integer millionths), so sums don't depend on the order of addition.
WEIGHT_UNIT = 1e-6

# Maximum number of slots in the broadcast weight cache, indexed by key. Each 12-byte slot holds its most frequent
# n-gram among those seen at least twice. This keeps hot keys out of the join.
MAX_SLOTS = 1 << 21

# The largest shuffles run in waves, so only one wave's shuffle files are on disk at a time. Each join wave rescans all
# texts. There is one wave per WAVE_BYTES of text, up to MAX_WAVES; the wave count doesn't affect the results.
WAVE_BYTES = 16 << 20
MAX_WAVES = 8

# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# A token is in a repetition loop if the same n-gram also ends within this many preceding tokens.
MAX_LOOP_PERIOD = 8

# Words never contain spaces, so these markers are distinct from any real word.
_START, _END = (xxhash.xxh3_64_intdigest(marker) for marker in (b" start", b" end"))

# An n-gram's key is the XOR of its word hashes, each rotated by this many more bits than the next word's.
_ROTATION = 7
_MAX_ORDER = 64 // _ROTATION

# Text chunk size for per-byte and per-token passes, small enough for their arrays to fit in the CPU cache.
_CACHED_BYTES = 1 << 18

# Approximate amount of training text whose weights are read by one task.
_TASK_BYTES = 24 << 20

# Bytes of text per key in a shard's ``SHARD_KEYS`` budget, for counting and joining respectively.
_COUNTED_BYTES, _JOINED_BYTES = 5, 12

# For an n-gram used as a context, ``total`` sums the counts of its extensions, and ``followers`` is the number of
# extensions with a count of 1, 2 and 3+. Exactly one of the blocks containing an n-gram ``owns`` it.
_STAT_FIELDS = [("count", np.int64), ("total", np.int64), ("followers", np.int64, 3)]
_KEY = ("key", np.uint64)
_OWNS = ("owns", np.bool_)
_WEIGHT_DTYPE = np.dtype([_KEY, ("weight", np.int32)])
_OCCURRENCE_DTYPE = np.dtype([("row", np.int32), ("is_new_key", np.bool_)])
_ENCODED_DTYPES = {"vocabulary": np.uint64, "sequence": np.int32, "sizes": np.int64}
_DOCUMENT_SCHEMA = "doc_id long, content long, known long"
_DOCUMENT_STATS_SCHEMA = "doc_id long, content long, is_valid boolean, n_bytes long, n_tokens long, n_looped long, family long"

# Sender ID for model weights and for the state message forwarded back to a block.
_SENTINEL_ID = -1


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. ``token_weight`` is added per token; ``texts`` maps training text hashes to ``learnt`` sums.

    Each row of ``weights`` holds a block of training texts, encoded as their ``sizes`` and a ``sequence`` of indices
    into a ``vocabulary`` of hashes. It also holds the ``weights`` of the n-grams the block owns, and ``ranks``. For each
    n-gram length and text position, the rank is 1 + the bit length of the owned n-gram's count, or 0 if there is none.
    """

    order: int
    weights: DataFrame
    texts: DataFrame
    token_weight: int
    text_bytes: int


class _NGrams(NamedTuple):
    """A block's distinct n-grams of one length: sorted keys, one end position each, and the n-gram ID per position."""

    keys: np.ndarray
    ends: np.ndarray
    numbers: np.ndarray
    text_starts: np.ndarray


class _LevelStats(NamedTuple):
    """Global statistics for one n-gram length: discounts, number of n-grams, total count and total discounted mass."""

    discounts: np.ndarray
    size: int
    total: int
    spare: float


class _Wave(NamedTuple):
    """One pass of the join, covering the shard range [``first``, ``stop``) out of ``shards`` in total."""

    first: int
    stop: int
    shards: int

    def has(self, keys: np.ndarray) -> np.ndarray:
        low, high = (
            -(-(shard << 32) // self.shards) << 32 for shard in (self.first, self.stop)
        )
        return (keys >= low) & (keys <= high - 1)


def _pad_sequences(
    hashes: np.ndarray, counts: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    sizes = counts + order
    offsets = sizes_to_offsets(sizes)
    tokens = np.full(sizes.sum(), _START, np.uint64)
    tokens[concat_ranges(offsets[:-1] + order - 1, counts)] = hashes
    tokens[offsets[1:] - 1] = _END
    return tokens, sizes


def _encode_texts(order: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Dictionary-encode texts into one row, padding each with ``order - 1`` start markers and one end marker."""
    hashed_chunks = (
        hash_words(chunk["text"]) for chunk in rechunk_batches([rows], _CACHED_BYTES)
    )
    tokens, sizes = _pad_sequences(*map(np.concatenate, zip(*hashed_chunks)), order)
    encoded = pa.array(tokens).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy()
    sequence = encoded.indices.to_numpy()
    # Small IDs compress best, so assign them to the most frequent words. All singletons share ID 0.
    counts = np.bincount(sequence)
    word_ids = np.empty(len(vocabulary), np.int32)
    by_count = np.lexsort((vocabulary * (counts > 1), -counts))
    word_ids[by_count] = np.arange(1, len(vocabulary) + 1)
    word_ids[counts == 1] = 0
    columns = (
        compress_records([values])
        for values in (vocabulary[by_count], word_ids.take(sequence), sizes)
    )
    return pa.record_batch(
        [to_list_array(rows["content"], [len(rows)]), *columns],
        ["content", *_ENCODED_DTYPES],
    )


def _decode_texts(rows: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the token hashes and padded text lengths for each row produced by ``_encode_texts``."""
    for vocabulary, sequence, sizes in zip(
        *(
            decompress_records(rows[name], dtype)
            for name, dtype in _ENCODED_DTYPES.items()
        )
    ):
        # Singletons are stored at the end of the vocabulary, in order of appearance.
        tokens = vocabulary.take(sequence - 1)
        singletons = np.flatnonzero(sequence == 0)
        tokens[singletons] = vocabulary[len(vocabulary) - len(singletons) :]
        yield tokens, sizes


def _iter_ngram_keys(tokens: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """For each length from 1 to ``order``, yield the keys of the n-grams ending at each token."""
    keys = tokens
    yield keys
    for _ in range(1, order):
        prefix_keys, keys = keys[:-1], tokens.copy()
        keys[1:] ^= prefix_keys << _ROTATION
        keys[1:] ^= prefix_keys >> (64 - _ROTATION)
        yield keys


def _iter_usage_masks(sizes: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """For each length from 1 to ``order``, yield a mask of the end positions whose n-grams the model uses."""
    offsets = sizes_to_offsets(sizes)
    for context_length in range(order):
        is_used = np.ones(offsets[-1], bool)
        # N-grams ending at the last start marker are needed as contexts for the first token.
        for position in range(max(order - 2, context_length)):
            is_used[offsets[:-1] + position] = False
        yield is_used


def _iter_distinct_ngrams(
    block: pa.RecordBatch, order: int, min_length: int = 1
) -> Iterator[_NGrams]:
    tokens, sizes = next(_decode_texts(block))
    for keys, is_used in islice(
        zip(_iter_ngram_keys(tokens, order), _iter_usage_masks(sizes, order)),
        min_length - 1,
        None,
    ):
        keys, sort_indices = sort_with_indices(keys[is_used])
        ends, first_indices = np.flatnonzero(is_used).take(
            sort_indices
        ), np.flatnonzero(is_first := run_starts(keys))
        ngram_ids = np.full(len(tokens), -1, np.int32)
        ngram_ids[ends] = np.cumsum(is_first, dtype=np.int32) - 1
        yield _NGrams(
            keys.take(first_indices),
            ends.take(first_indices),
            ngram_ids,
            sizes_to_offsets(sizes)[:-1],
        )


def _wave_count(text_bytes: int) -> int:
    return min(text_bytes // WAVE_BYTES + 1, MAX_WAVES)


def _stats_dtype(first_field: tuple, is_context: bool) -> np.dtype:
    return np.dtype([first_field, *(_STAT_FIELDS if is_context else _STAT_FIELDS[:1])])


def _compute_block_stats(
    order: int,
    length: int,
    shards: int,
    block: int,
    rows: pa.RecordBatch,
    mail: pa.Table | None = None,
) -> pa.RecordBatch:
    """Compute a block's partial statistics for one n-gram length. ``mail`` holds the totals for ``length + 1``."""
    levels = _iter_distinct_ngrams(rows, order, length)
    ngrams = next(levels)
    stats = np.zeros(len(ngrams.keys), _stats_dtype(_KEY, length < order))
    stats["key"] = ngrams.keys
    # The highest order uses occurrence counts; lower orders use continuation counts (distinct preceding words).
    if length == order:
        stats["count"] = np.bincount(ngrams.numbers + 1, minlength=len(stats) + 1)[1:]
    else:
        higher_order_stats = read_messages(
            mail, _stats_dtype(_OWNS, length + 1 < order)
        )
        is_owned = higher_order_stats["owns"] & (higher_order_stats["count"] > 0)
        ends = next(levels).ends[is_owned]
        counts = higher_order_stats["count"][is_owned]
        context_ids = ngrams.numbers[ends - 1]
        stats["count"] = np.bincount(ngrams.numbers[ends], minlength=len(stats))
        stats["total"] = np.bincount(context_ids, counts, len(stats))
        count_bins = 3 * context_ids + np.minimum(counts, 3) - 1
        stats["followers"] = np.bincount(count_bins, minlength=3 * len(stats)).reshape(
            -1, 3
        )
    return route_to_shards(block, stats, shards)


def _aggregate_shard_stats(is_context: bool, requests: pa.Table) -> pa.Table:
    """Sum n-gram statistics across blocks and reply to each block with the totals and its ownership flags.

    One reply also carries the shard's ``census``: its total count and the number of counts equal to 1, 2, 3, 4 and 5+.
    """
    requests, dtype = requests.sort_by("sender"), _stats_dtype(_KEY, is_context)
    keys = [
        block_stats["key"].copy()
        for block_stats in decompress_records(requests["records"], dtype)
    ]
    offsets = sizes_to_offsets(list(map(len, keys)))[1:-1]
    keys = np.concatenate(keys)
    keys, sort_indices = sort_with_indices(keys)
    is_first = run_starts(keys)
    ngram_ids = np.empty(len(keys), np.int32)
    owner_flags = np.zeros(len(keys), bool)
    ngram_ids[sort_indices] = np.cumsum(is_first, dtype=np.int32) - 1
    owner_flags[sort_indices[is_first]] = True
    totals = {name: np.zeros(is_first.sum(), dtype[name]) for name in dtype.names[1:]}
    for block_stats, block_ngram_ids in zip(
        decompress_records(requests["records"], dtype), np.split(ngram_ids, offsets)
    ):
        for name, values in totals.items():
            values[block_ngram_ids] = (
                values.take(block_ngram_ids, axis=0) + block_stats[name]
            )

    def build_reply(block_ngram_ids: np.ndarray, is_owned: np.ndarray) -> np.ndarray:
        stats = np.empty(len(is_owned), _stats_dtype(_OWNS, is_context))
        stats["owns"] = is_owned
        for name, values in totals.items():
            stats[name] = values.take(block_ngram_ids, axis=0)
        return stats

    summary = [
        totals["count"].sum(),
        *np.bincount(np.minimum(totals["count"], 5), minlength=6)[1:],
    ]
    replies = reply_to_senders(
        requests,
        map(build_reply, np.split(ngram_ids, offsets), np.split(owner_flags, offsets)),
    )
    return replies.append_column(
        "census",
        pa.array([summary] + [None] * (len(replies) - 1), pa.list_(pa.int64())),
    )


def _compute_level_stats(replies: DataFrame) -> _LevelStats:
    total, n1, n2, n3, n4, n5_plus = replies.select(
        *(F.sum(F.col("census")[i]) for i in range(6))
    ).first()
    if not total:
        return _LevelStats(np.array(FALLBACK_DISCOUNTS), 0, 1, 1.0)
    discounts = np.array(FALLBACK_DISCOUNTS)
    if min(n1, n2, n3) > 0:
        ratio = n1 / (n1 + 2 * n2)
        estimates = [
            1 - 2 * ratio * n2 / n1,
            2 - 3 * ratio * n3 / n2,
            3 - 4 * ratio * n4 / n3,
        ]
        if min(estimates) > 0:
            discounts = np.array(estimates)
    counts_of_counts = [n1, n2, n3 + n4 + n5_plus]
    return _LevelStats(
        discounts, sum(counts_of_counts), total, discounts @ counts_of_counts
    )


def _compute_block_weights(
    levels: list[_LevelStats], block: int, rows: pa.RecordBatch, mail: pa.Table
) -> pa.Table:
    """Build a block's model row from the aggregated statistics for all n-gram lengths."""
    # Unigrams share one context and back off to a uniform distribution over the vocabulary plus the unknown word.
    probs, totals, backoff_mass = np.array(
        [[1 / (levels[0].size + 1)], [levels[0].total], [levels[0].spare]]
    )
    lower_ids = None
    all_ranks = []
    all_weights = []
    weight_sums = np.zeros(len(rows["content"][0]), np.int64)
    for length, (level, ngrams) in enumerate(
        zip(levels, _iter_distinct_ngrams(rows, len(levels))), 1
    ):
        stats = read_messages(
            mail.filter(pc.equal(mail["length"], length)),
            _stats_dtype(_OWNS, length < len(levels)),
        )
        seen = np.flatnonzero(stats["count"])
        counts = stats["count"][seen]
        ends = ngrams.ends[seen]
        suffixes, contexts = (
            (0, 0) if lower_ids is None else (lower_ids[ends], lower_ids[ends - 1])
        )
        discounted = counts - level.discounts[np.minimum(counts, 3) - 1]
        backoff_term = backoff_mass[contexts] * probs[suffixes]
        probs, weights = np.zeros((2, len(stats)))
        probs[seen], weights[seen] = (discounted + backoff_term) / totals[
            contexts
        ], np.log10(1 + discounted / backoff_term)
        if length < len(levels):
            lower_ids = ngrams.numbers
            totals = stats["total"].copy()
            backoff_mass = (stats["followers"] * levels[length].discounts).sum(axis=1)
            seen_contexts = np.flatnonzero(totals)
            weights[seen_contexts] += np.log10(
                backoff_mass[seen_contexts] / totals[seen_contexts]
            )
        ranks = np.zeros(len(ngrams.numbers), np.uint8)
        ranks[ngrams.ends] = stats["owns"] * (1 + np.frexp(stats["count"])[1])
        # Positions where no n-gram ends have ID -1, which selects the appended zero weight.
        position_weights = np.append(np.rint(weights / WEIGHT_UNIT), 0).astype(
            np.int32
        )[ngrams.numbers]
        weight_sums += np.add.reduceat(
            position_weights, ngrams.text_starts, dtype=np.int64
        )
        all_ranks.append(ranks)
        all_weights.append(position_weights[ranks > 0])
    arrays = (
        compress_records([np.concatenate(parts)]) for parts in (all_ranks, all_weights)
    )
    columns = [*rows.columns, to_list_array(weight_sums, [len(weight_sums)]), *arrays]
    return pa.table(columns, [*rows.column_names, "learnt", "ranks", "weights"])


def _count_ngrams(
    blocks: Blocks,
    order: int,
    length: int,
    shards: int,
    higher_order_stats: DataFrame | None,
) -> DataFrame:
    """Return reply messages giving each block the corpus-wide statistics for its n-grams of one length."""
    compute_stats = partial(_compute_block_stats, order, length, shards)
    if higher_order_stats is None:
        requests = blocks.map(compute_stats, MESSAGE_SCHEMA)
    else:
        requests = blocks.receive(
            higher_order_stats,
            lambda *block: pa.Table.from_batches([compute_stats(*block)]),
            MESSAGE_SCHEMA,
        )
    by_shard = requests.groupBy("receiver")
    replies = by_shard.applyInArrow(
        lambda mail: _aggregate_shard_stats(length < order, mail),
        f"{MESSAGE_SCHEMA}, census array<long>",
    )
    return corpus.stored(replies, corpus.LARGE_ROW_WRITE_OPTIONS).withColumn(
        "length", F.lit(length)
    )


def train_kneser_ney(docs: DataFrame, *, order: int = 3) -> KneserNeyModel:
    """Train a model on the words of every row, lowercasing ASCII letters and appending one end marker per row."""
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be between 1 and {_MAX_ORDER}")
    # Blocks and their statistics are cleaned up on exit, so write the model in the outer context to preserve it.
    outer_context = copy_context()
    with temporary_results(docs.sparkSession):
        blocks = Blocks.of(
            docs.select(corpus.content(), corpus.text()), partial(_encode_texts, order)
        )
        stats_by_length = {}
        text_bytes = blocks.text_bytes()
        shards = shard_count(docs.sparkSession, text_bytes // _COUNTED_BYTES)
        n_waves = _wave_count(text_bytes)
        for length in range(order, 0, -1):
            stats_by_length[length] = _count_ngrams(
                blocks, order, length, shards, stats_by_length.get(length + 1)
            )
        levels = [
            _compute_level_stats(replies)
            for replies in reversed(stats_by_length.values())
        ]

        def compute_wave_weights(wave: int) -> DataFrame:
            wave_blocks = Blocks(
                blocks.table.filter(F.pmod(F.xxhash64("block"), n_waves) == wave)
            )
            messages = union_all(stats_by_length.values()).filter(
                F.pmod(F.xxhash64("receiver"), n_waves) == wave
            )
            encoded_fields = ", ".join(f"{name} binary" for name in _ENCODED_DTYPES)
            schema = f"content array<long>, {encoded_fields}, learnt array<long>, ranks binary, weights binary"
            rows = wave_blocks.receive(
                messages, partial(_compute_block_weights, levels), schema
            )
            return outer_context.run(
                corpus.stored, rows, corpus.LARGE_ROW_WRITE_OPTIONS
            )

        weights = union_all(map(compute_wave_weights, range(n_waves)))
    # Each wave writes small files. Coalesce them, since startup cost would dominate with one Python task per file.
    weights = weights.coalesce(
        max(
            text_bytes // _TASK_BYTES, docs.sparkSession.sparkContext.defaultParallelism
        )
    )
    texts = corpus.stored(weights.select(F.inline(F.arrays_zip("content", "learnt"))))
    token_weight = np.log10(levels[0].spare / levels[0].total / (levels[0].size + 1))
    return KneserNeyModel(
        order,
        weights.drop("content", "learnt"),
        texts,
        round(token_weight / WEIGHT_UNIT),
        text_bytes,
    )


def _iter_model_entries(
    order: int, wave: _Wave, batches: Batches
) -> Iterator[Iterator[np.ndarray]]:
    """Yield the keys, weights and ranks of the wave's n-grams for each model row."""

    def iter_level_entries(
        tokens: np.ndarray, weights: np.ndarray, all_ranks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for keys, ranks in zip(_iter_ngram_keys(tokens, order), all_ranks):
            owned = np.flatnonzero(ranks > 0)
            selected = np.flatnonzero(wave.has(keys).take(owned))
            positions = owned.take(selected)
            yield keys.take(positions), weights.take(selected), ranks.take(positions)
            weights = weights[len(owned) :]

    for batch in batches:
        arrays = decompress_records(batch["weights"], np.int32), decompress_records(
            batch["ranks"], np.uint8
        )
        for (tokens, _), weights, ranks in zip(_decode_texts(batch), *arrays):
            yield map(
                np.concatenate,
                zip(*iter_level_entries(tokens, weights, ranks.reshape(order, -1))),
            )


def _build_weight_cache(model: KneserNeyModel) -> tuple[np.ndarray, np.ndarray]:
    """Return the key and weight of each cache slot's most frequent n-gram, or zeros if none has a count of 2 or more.

    A key's high bits determine both its slot and its wave, so the slots for one wave stay in the CPU cache.
    """
    order = model.order
    n_slots = min(1 << model.text_bytes.bit_length(), MAX_SLOTS)

    def iter_repeated_ngrams(batches: Batches) -> Batches:
        for keys, weights, ranks in _iter_model_entries(order, _Wave(0, 1, 1), batches):
            columns = {
                "gram": keys.view(np.int64),
                "weight": weights,
                "rank": ranks.view(np.int8),
            }
            yield pa.record_batch(columns).filter(ranks > 2)

    # Break ties on the key's bits so that the key and weight come from the same row.
    rank_expr = f"shiftleft(CAST(rank AS long), 56) | (gram & {(1 << 56) - 1})"
    ngrams = map_batches(
        model.weights, iter_repeated_ngrams, "gram long, weight int, rank byte"
    )
    agg_exprs = (
        f"max_by({name}, {rank_expr}) AS {name}" for name in ("gram", "weight")
    )
    cache_entries = summarize(
        ngrams,
        [f"shiftrightunsigned(gram, {65 - n_slots.bit_length()}) AS slot"],
        *agg_exprs,
    )
    keys = np.zeros(n_slots, np.int64)
    weights = np.zeros(n_slots, np.int32)
    with temporary_results(ngrams.sparkSession):
        for batch in corpus.stored(cache_entries).toArrow().to_batches():
            slots, *columns = (column.to_numpy() for column in batch.columns)
            keys[slots], weights[slots] = columns
    return keys.view(np.uint64), weights


def _in_loop(keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the n-gram keys in a repetition loop. ``positions`` holds each token's index in its text."""
    is_looped = np.zeros(len(keys), bool)
    for period in range(1, MAX_LOOP_PERIOD + 1):
        is_looped[period:] |= (keys[period:] == keys[:-period]) & (
            positions[period:] >= period
        )
    return is_looped


def _emit_model_weights(order: int, wave: _Wave, batches: Batches) -> Batches:
    for keys, weights, _ in _iter_model_entries(order, wave, batches):
        (keys, sort_indices), entries = sort_with_indices(keys), np.empty(
            len(keys), _WEIGHT_DTYPE
        )
        entries["key"], entries["weight"] = keys, weights.take(sort_indices)
        yield route_to_shards(_SENTINEL_ID, entries, wave.shards)


def _compute_document_stats(order: int, batches: Batches) -> Batches:
    """Compute model-independent statistics per row: size, looped token count and max hash of adjacent n-gram pairs."""
    for rows in rechunk_batches(batches, 4 * _CACHED_BYTES):
        words = split_words(rows["text"])
        tokens, sizes = _pad_sequences(
            words.hashes[words.sequence], words.counts, order
        )
        positions = concat_ranges(0, sizes)
        starts = sizes_to_offsets(sizes)[:-1]
        *_, keys = _iter_ngram_keys(tokens, order)
        shingle_hashes = (keys ^ mix64(np.roll(keys, order))) * (
            positions >= 2 * order - 1
        )
        stats = {
            "n_bytes": pc.binary_length(rows["text"]).cast(pa.int64()),
            "n_tokens": sizes - order + 1,
            "n_looped": np.add.reduceat(
                _in_loop(keys, positions - order + 1), starts, dtype=np.int64
            ),
            "family": np.maximum.reduceat(shingle_hashes >> 1, starts).view(np.int64),
        }
        yield pa.record_batch(
            {name: rows[name] for name in ("doc_id", "content", "is_valid")} | stats
        )


def _scan_ngrams(
    block: pa.RecordBatch, order: int, wave: _Wave
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the wave's n-gram keys and their row indices, one chunk at a time."""
    row_offset = 0
    for rows in rechunk_batches([block], _CACHED_BYTES):
        tokens, sizes = _pad_sequences(*hash_words(rows["text"]), order)
        offsets = sizes_to_offsets(sizes)
        for keys, is_used in zip(
            _iter_ngram_keys(tokens, order), _iter_usage_masks(sizes, order)
        ):
            ends = np.flatnonzero(is_used & wave.has(keys))
            yield keys.take(ends), row_offset + sizes_to_segment_ids(
                np.diff(np.searchsorted(ends, offsets))
            )
        row_offset += len(rows)


def _emit_weight_requests(
    order: int, wave: _Wave, slots: Broadcast, batches: Batches
) -> Batches:
    """Request weights for the wave's n-grams that miss the broadcast cache, deduplicated per block.

    Each block also sends itself a state message via an arbitrary shard, holding its ``documents`` with their partial
    weight sums and the occurrences of the requested n-grams.
    """
    cache_keys, cache_weights = slots.value
    for block, rows in enumerate(
        rechunk_batches(batches), TaskContext.get().partitionId() << 20
    ):
        keys, row_indices = map(np.concatenate, zip(*_scan_ngrams(rows, order, wave)))
        slot_indices = (keys >> (65 - len(cache_keys).bit_length())).view(np.int64)
        is_cache_hit = cache_keys.take(slot_indices) == keys
        cached_sums = np.bincount(
            row_indices, cache_weights.take(slot_indices) * is_cache_hit, len(rows)
        ).astype(np.int64)
        cache_misses = np.flatnonzero(~is_cache_hit)
        keys, sort_indices = sort_with_indices(keys.take(cache_misses))
        occurrences = np.empty(len(cache_misses), _OCCURRENCE_DTYPE)
        is_new_key = run_starts(keys)
        occurrences["row"], occurrences["is_new_key"] = (
            row_indices.take(cache_misses).take(sort_indices),
            is_new_key,
        )
        partial_scores = rows.select(["doc_id", "content"]).append_column(
            "known", pa.array(cached_sums)
        )
        documents = to_list_array(partial_scores.to_struct_array(), [len(rows)])
        requests = route_to_shards(block, keys[is_new_key].view([_KEY]), wave.shards)
        requests = requests.append_column(
            "documents", pa.nulls(len(requests), documents.type)
        )
        yield requests
        relay_shard = wave.first + assign_shards(
            mix64(np.uint64([block])), wave.stop - wave.first
        )
        yield pa.record_batch(
            [[block], relay_shard, compress_records([occurrences]), documents],
            requests.schema,
        )


def _lookup_weights(mail: pa.Table) -> pa.Table:
    """Reply to a shard's requests with weights (0 for unseen n-grams) and forward the block state messages."""
    is_model = pc.equal(mail["sender"], _SENTINEL_ID)
    is_state = pc.is_valid(mail["documents"])
    entries = read_messages(mail.filter(is_model), _WEIGHT_DTYPE)
    keys, sort_indices = sort_with_indices(entries["key"].copy())
    # Append a zero-weight sentinel so that binary search results are always in bounds.
    keys, weights = np.append(keys, ~np.uint64(0)), np.append(
        entries["weight"].take(sort_indices), np.int32(0)
    )
    # Most requested n-grams are unseen. A bitmap on the keys' low bits filters out most of them before the search.
    key_bitmap = np.zeros(4 << len(keys).bit_length(), bool)
    key_bitmap[keys.view(np.int64) & (len(key_bitmap) - 1)] = True

    def build_reply(query_keys: np.ndarray) -> np.ndarray:
        result = np.zeros(len(query_keys), np.int32)
        candidates = np.flatnonzero(
            key_bitmap.take(query_keys.view(np.int64) & (len(key_bitmap) - 1))
        )
        positions = np.searchsorted(keys, query_keys := query_keys.take(candidates))
        result[candidates] = weights.take(positions) * (
            keys.take(positions) == query_keys
        )
        return result

    requests = mail.filter(pc.invert(pc.or_(is_model, is_state)))
    states = mail.filter(is_state)
    replies = reply_to_senders(
        requests, map(build_reply, decompress_records(requests["records"], np.uint64))
    )
    forwarded = [
        np.full(len(states), _SENTINEL_ID),
        states["sender"],
        states["records"],
        states["documents"],
    ]
    return pa.concat_tables(
        [pa.table(forwarded, mail.column_names), replies], promote_options="default"
    )


def _accumulate_weights(mail: pa.Table) -> pa.Table:
    """Return a block's documents with the looked-up weights added to their partial sums in ``known``."""
    is_state = pc.is_valid(mail["documents"])
    state = mail.filter(is_state)
    weights = read_messages(mail.filter(pc.invert(is_state)), np.int32)
    documents = pa.Table.from_struct_array(state["documents"][0].values)
    occurrences = read_messages(state, _OCCURRENCE_DTYPE)
    lookup_sums = np.bincount(
        occurrences["row"],
        weights[np.cumsum(occurrences["is_new_key"]) - 1],
        len(documents),
    )
    weight_sums = pc.add(documents["known"], lookup_sums.astype(np.int64))
    return documents.set_column(
        documents.column_names.index("known"), "known", weight_sums
    )


def _score_wave(
    texts: DataFrame, model: KneserNeyModel, wave: _Wave, slots: Broadcast
) -> DataFrame:
    """Sum each row's n-gram weights for one wave."""
    schema = f"{MESSAGE_SCHEMA}, documents array<struct<{_DOCUMENT_SCHEMA}>>"
    # Sort so that a retried task produces the same block boundaries.
    sorted_texts = texts.sortWithinPartitions("doc_id", "content")
    requests = map_batches(
        sorted_texts, partial(_emit_weight_requests, model.order, wave, slots), schema
    )
    model_entries = map_batches(
        model.weights, partial(_emit_model_weights, model.order, wave), MESSAGE_SCHEMA
    )
    messages = requests.unionByName(model_entries, allowMissingColumns=True)
    replies = messages.groupBy("receiver").applyInArrow(_lookup_weights, schema)
    return corpus.stored(
        replies.groupBy("receiver").applyInArrow(_accumulate_weights, _DOCUMENT_SCHEMA)
    )


def _reload_texts(docs: DataFrame, doc_stats: DataFrame) -> DataFrame:
    """Reload the texts listed in ``doc_stats``. The prefilter may let a few false positives through.

    UTF-8 validation costs as much as the read itself, so it is only repeated for IDs that had invalid text.
    """
    may_be_invalid = corpus.bitmap_prefilter(
        doc_stats.filter("NOT is_valid").select("doc_id"), corpus.doc_id()
    )
    raw_text = F.col("text").cast(docs.select(corpus.text()).schema[0].dataType)
    text = F.when(may_be_invalid | F.isnull("text"), corpus.text()).otherwise(raw_text)
    texts = docs.select(
        corpus.doc_id(), F.xxhash64(text).alias("content"), text.alias("text")
    )
    return texts.filter(
        corpus.bitmap_prefilter(doc_stats.select("content"), F.col("content"))
    )


def log_perplexities(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Compute ``n_tokens`` and the base-10 ``log_perplexity`` for each distinct (``doc_id``, ``content``) pair.

    ``n_looped`` counts the tokens in repetition loops. ``family`` is the maximum hash over adjacent n-gram pairs, a
    fingerprint that near-duplicate texts usually share.
    """
    spark, docs = docs.sparkSession, corpus.repartition_if_small(docs)
    texts = docs.select(
        corpus.doc_id(),
        corpus.content(),
        F.is_valid_utf8("text").alias("is_valid"),
        corpus.text(),
    )

    def compute_scores() -> DataFrame:
        doc_stats = corpus.stored(
            map_batches(
                texts,
                partial(_compute_document_stats, model.order),
                _DOCUMENT_STATS_SCHEMA,
            )
        )
        text_bytes = model.text_bytes + (
            doc_stats.agg(F.sum("n_bytes")).first()[0] or 0
        )
        n_waves = _wave_count(text_bytes)
        shards_per_wave = -(-shard_count(spark, text_bytes // _JOINED_BYTES) // n_waves)
        waves = (
            _Wave(
                i * shards_per_wave,
                (i + 1) * shards_per_wave,
                n_waves * shards_per_wave,
            )
            for i in range(n_waves)
        )

        joined_stats = corpus.stored(
            lookup(doc_stats, model.texts.dropDuplicates(["content"]), "content")
        )
        # A few training texts also pass the prefilter; their recomputed sums match the precomputed ones.
        unseen_texts = _reload_texts(docs, joined_stats.filter("learnt IS NULL"))
        weight_cache = spark.sparkContext.broadcast(_build_weight_cache(model))
        cleanup.callback(weight_cache.destroy)
        wave_sums = union_all(
            _score_wave(unseen_texts, model, wave, weight_cache) for wave in waves
        )
        total_expr = (
            f"coalesce(sum(learnt), sum(known)) + sum(n_tokens) * {model.token_weight}"
        )
        return summarize(
            joined_stats.unionByName(wave_sums, allowMissingColumns=True),
            ["doc_id", "content"],
            "max(n_tokens) AS n_tokens",
            "max(n_looped) AS n_looped",
            "max(family) AS family",
            f"-({total_expr}) / sum(n_tokens) * {WEIGHT_UNIT} AS log_perplexity",
        )

    with ExitStack() as cleanup:
        return corpus.materialize_with_cleanup(spark, compute_scores)
