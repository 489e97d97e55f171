"""Train a trigram model on a full corpus, store it as sharded tries, and score documents with it.

Tokens are the words, with A to Z lowercased, plus one end token per document. Each token has the unigram probability
(count + 0.5) / (all tokens + 0.5 * (distinct tokens + 1)), which is interpolated with its bigram and trigram estimates.
No n-gram is pruned, and no word is mapped to an unknown token. The most frequent words get compact ids in a broadcast
lexicon of bounded size. Rare words use their 64-bit hashes, so the lexicon saves space but does not affect scores.

N-grams are sharded by their first two words, or by the first word alone if it is not in the lexicon. Each shard can
therefore compute its probabilities independently, and a block of documents needs only one lookup per token. When the
training documents are also scored, their count messages double as lookup requests.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from grainbook.llm import corpus, trie
from grainbook.llm.arrays import mix64, sizes_to_offsets, run_starts
from grainbook.llm.batches import (
    Batches,
    to_binary_array,
    to_list_array,
    rechunk_batches,
    flatten_binary,
    map_batches,
    split_words,
)
from grainbook.llm.blocks import (
    Blocks,
    message_schema,
    build_messages,
    read_reply_field,
    replies,
    shard_count,
    assign_shards,
)
from grainbook.llm.trie import (
    VALUE_FIELDS,
    PROBABILITIES,
    RARE,
    SHIFTS,
    WORD_MASK,
    Trie,
    Trigrams,
)
from grainbook.operators.frames import union_all
from grainbook.operators.joins import lookup

# A two-word prefix is hot in a block if it has more than this many distinct successors there.
BUSY_PAIR = 64
# Shards are queried in this many waves, so that only one wave's shuffle files are on disk at a time.
WAVES = 2

_END, _FIRST_WORD = 0, 1
_COUNT_FIELDS = ("trigrams", "hashes", "counts")
_MERGE_CHUNKS = 8
_MERGE_RECORDS = 1_500_000
# Combined schema of a shard's trie row and its reply rows.
_BUILD_OUTPUT_SCHEMA = pa.schema(
    dict.fromkeys(("sender", "receiver", "tokens"), pa.int64())
    | dict.fromkeys(("trie", *VALUE_FIELDS, "rare"), pa.binary())
    | {"is_crowded": pa.bool_()}
)


@dataclass(frozen=True)
class TrainingDocuments:
    """The training documents in blocks with negative ids, and the replies computed for them while building the tries.

    The replies exclude each block's hot prefixes and the ``crowded`` shards, which received too many records to buffer.
    """

    blocks: Blocks
    replies: DataFrame
    crowded: list[int]


@dataclass(frozen=True)
class TrigramModel:
    """A trained trigram model. ``words`` has the count per word hash, and ``tries`` has one row per shard.

    ``lexicon`` holds the sorted hashes of the common words, their ids, and the count per id.
    """

    words: DataFrame
    tries: DataFrame
    shards: int
    lexicon: Broadcast
    n_tokens: int
    n_distinct: int
    discount: float
    training: TrainingDocuments | None = None


def _merge_counts(
    parts: Sequence[Sequence[np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial (keys, counts) arrays into sorted distinct keys and their total counts."""
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys)
    starts = np.flatnonzero(run_starts(keys[order]))
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _count_words(batches: Batches) -> Batches:
    word_batches = (split_words(batch["text"]) for batch in rechunk_batches(batches))
    partial_counts = (
        (words.hashes.view(np.int64), np.bincount(words.sequence))
        for words in word_batches
    )
    for parts in batched(partial_counts, _MERGE_CHUNKS):
        yield pa.record_batch(list(_merge_counts(parts)), ["word", "count"])


def _build_lexicon(
    word_counts: DataFrame, size: int, n_documents: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign lexicon ids to all words above a count threshold, chosen so that at most ``size`` words qualify."""
    # Safe to collect: a corpus of n words has fewer than sqrt(2n) distinct counts.
    histogram = (
        word_counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    counts = histogram["count"].to_numpy()
    n_words = histogram["words"].to_numpy()
    exceeds_size = np.cumsum(n_words) > size
    common_words = word_counts.where(
        F.col("count") > int(counts[exceeds_size].max(initial=0))
    ).toArrow()
    common_words = common_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    hashes = common_words["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    id_counts = np.concatenate(([n_documents], common_words["count"].to_numpy()))
    return hashes[order], (order + _FIRST_WORD).astype(np.int32), id_counts


def _encode_documents(docs: DataFrame, lexicon: Broadcast) -> Blocks:
    """Encode documents into blocks of token ids, including the end token, and hashes of their rare words."""

    def encode(rows: pa.RecordBatch) -> pa.RecordBatch:
        (lexicon_hashes, lexicon_ids, _), words = lexicon.value, split_words(
            rows["text"]
        )
        positions = np.searchsorted(lexicon_hashes, words.hashes)
        matches = np.flatnonzero(positions < len(lexicon_hashes))
        matches = matches[lexicon_hashes[positions[matches]] == words.hashes[matches]]
        word_ids = np.full(len(positions), RARE, np.int32)
        word_ids[matches] = lexicon_ids[positions[matches]]
        token_ids = word_ids[words.sequence]
        offsets = sizes_to_offsets(words.counts)
        rare_indices = np.flatnonzero(token_ids == RARE)
        return pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "ids": to_list_array(
                    np.insert(token_ids, offsets[1:], _END), words.counts + 1
                ),
                "rare": to_list_array(
                    words.hashes[words.sequence[rare_indices]].view(np.int64),
                    np.diff(rare_indices.searchsorted(offsets)),
                ),
            }
        )

    return Blocks.of(docs.select(corpus.doc_id(), corpus.text()), encode)


def _extract_trigrams(rows: pa.RecordBatch, n_common: int) -> Trigrams:
    """Return the trigram centred on each token of a block, padding both document boundaries with the end token."""
    tokens = rows["ids"].flatten().to_numpy().copy()
    rare_hashes, ranks = np.unique(
        rows["rare"].flatten().to_numpy(), return_inverse=True
    )
    tokens[tokens == RARE] = n_common + ranks
    columns = (
        np.roll(tokens, 1),
        tokens,
        np.where(tokens == _END, _END, np.roll(tokens, -1)),
    )
    return Trigrams(np.column_stack(columns), n_common, rare_hashes)


def _sort_by_shard(trigrams: Trigrams, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigrams' shard ids in ascending order, and the indices that sort the trigrams by shard."""
    shard_keys = trigrams.names(0) * WORD_MASK + trigrams.names(1) * (
        trigrams.ids[:, 0] < trigrams.n_common
    )
    receivers = assign_shards(mix64(shard_keys.view(np.uint64)), n_shards)
    order = np.argsort(receivers.astype(np.min_scalar_type(n_shards)), kind="stable")
    return receivers[order], order


def _build_trigram_messages(
    sender: int, receivers: np.ndarray, trigrams: Trigrams, **fields: np.ndarray
) -> pa.RecordBatch:
    """Build messages containing packed ``trigrams``, the ``hashes`` of their rare words, and any extra fields."""
    packed, hashes = trigrams.packed()
    offsets = np.append(np.flatnonzero(run_starts(receivers)), len(receivers))
    n_rare = np.diff(
        np.flatnonzero(trigrams.ids >= trigrams.n_common).searchsorted(
            offsets * len(SHIFTS)
        )
    )
    messages = build_messages(sender, receivers, trigrams=packed, **fields)
    return messages.add_column(
        messages.schema.get_field_index("trigrams") + 1,
        "hashes",
        to_binary_array(hashes, n_rare),
    )


def _has_hot_prefix(trigrams: Trigrams, hot_threshold: int) -> np.ndarray:
    """Return a mask of the trigrams with a hot two-word prefix. The block's trigrams must be sorted and distinct."""
    prefix_starts = np.flatnonzero(
        run_starts(trigrams.ids[:, 0]) | run_starts(trigrams.ids[:, 1])
    )
    fanouts = np.diff(prefix_starts, append=len(trigrams.ids))
    return np.repeat(fanouts > hot_threshold, fanouts)


def _build_replies(shard: Trie, requests: pa.RecordBatch) -> pa.Table:
    trigrams, sizes = flatten_binary(requests["trigrams"], np.int64)
    results = shard.look_up(trigrams, flatten_binary(requests["hashes"], np.int64)[0])
    n_rare = np.diff(
        np.flatnonzero(trigrams >> SHIFTS[0] == RARE).searchsorted(
            sizes_to_offsets(sizes)
        )
    )
    rare_stats = to_binary_array(results.pop("rare").ravel(), 2 * n_rare)
    return replies(requests, sizes, **results).append_column("rare", rare_stats)


def _build_count_messages(blocks: Blocks, n_shards: int, n_common: int) -> DataFrame:
    """Build trigram count messages. Trigrams with a hot prefix are pre-aggregated across blocks by full trigram.

    This limits skew: however frequent a prefix is, its shard receives a few records per block, plus at most one per
    distinct successor.
    """
    hot_threshold = BUSY_PAIR
    schema = message_schema(*_COUNT_FIELDS)

    def count_trigrams(rows: pa.RecordBatch, hot: bool) -> tuple[Trigrams, np.ndarray]:
        trigrams, order, starts = _extract_trigrams(rows, n_common).distinct()
        selected = np.flatnonzero(_has_hot_prefix(trigrams, hot_threshold) == hot)
        return trigrams.take(selected), np.diff(starts, append=len(order))[selected]

    def to_messages(
        trigrams: Trigrams, counts: np.ndarray, sender: int = 0
    ) -> pa.RecordBatch:
        receivers, order = _sort_by_shard(trigrams, n_shards)
        return _build_trigram_messages(
            sender, receivers, trigrams.take(order), counts=counts[order]
        )

    def to_records(trigrams: Trigrams, counts: np.ndarray) -> pa.RecordBatch:
        (packed, hashes), n_rare = trigrams.packed(), (trigrams.ids >= n_common).sum(
            axis=1
        )
        return pa.record_batch(
            {
                "trigram": packed,
                "hashes": to_binary_array(hashes, n_rare),
                "count": counts,
            }
        )

    def records_to_messages(records: pa.RecordBatch) -> pa.RecordBatch:
        packed, hashes, counts = records.columns
        return to_messages(
            Trigrams.unpacked(
                packed.to_numpy(), flatten_binary(hashes, np.int64)[0], n_common
            ),
            counts.to_numpy(),
        )

    cold_messages = blocks.map(
        lambda block, rows: to_messages(*count_trigrams(rows, hot=False), block), schema
    )
    hot_counts = blocks.map(
        lambda _, rows: to_records(*count_trigrams(rows, hot=True)),
        "trigram long, hashes binary, count long",
    )
    hot_totals = hot_counts.groupBy("trigram", "hashes").sum("count")
    return cold_messages.unionByName(
        map_batches(
            hot_totals, lambda batches: map(records_to_messages, batches), schema
        )
    )


def _build_tries(
    blocks: Blocks, n_shards: int, lexicon: Broadcast, discount: float
) -> DataFrame:
    """Build one trie per shard, each returned as a row with a null sender.

    Shards that can buffer all their input also return replies to the training blocks (those with negative ids).
    """
    n_common = len(lexicon.value[2])

    def merge_parts(
        parts: Sequence[Sequence[np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        packed, hashes, counts = zip(*parts)
        trigrams, order, starts = Trigrams.unpacked(
            np.concatenate(packed), np.concatenate(hashes), n_common
        ).distinct()
        return *trigrams.packed(), np.add.reduceat(
            np.concatenate(counts)[order], starts
        )

    def build_shard(
        key: tuple[pa.Scalar, ...], messages: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = []
        n_unmerged = 0
        requests = []
        is_oversized = False
        for batch in messages:
            parts.append(
                [flatten_binary(batch[name], np.int64)[0] for name in _COUNT_FIELDS]
            )
            n_unmerged += len(parts[-1][0])
            if n_unmerged > _MERGE_RECORDS:
                parts = [merge_parts(parts)]
                n_unmerged = 0
                requests = []
                is_oversized = True
            if not is_oversized:
                requests.append(batch)
        trigrams, hashes, counts = merge_parts(parts)
        payload = trie.build(trigrams, counts, lexicon.value[2], discount, hashes)
        trie_row = {
            "receiver": key[0].as_py(),
            "tokens": counts.sum(),
            "trie": payload,
            "is_crowded": is_oversized,
        }
        outputs = [pa.Table.from_pylist([trie_row], _BUILD_OUTPUT_SCHEMA)]
        shard = Trie.mapped(payload)
        for batch in requests:
            if len(training_requests := batch.filter(batch["sender"].to_numpy() < 0)):
                outputs.append(_build_replies(shard, training_requests))
        yield from pa.concat_tables(outputs, promote_options="default").to_batches()

    # Send an empty message to every shard, so that shards without data still get a trie.
    empty_fields = (f"X'' AS {name}" for name in _COUNT_FIELDS)
    empty_messages = blocks.table.sparkSession.range(n_shards).selectExpr(
        "0L AS sender", "id AS receiver", *empty_fields
    )
    messages = _build_count_messages(blocks, n_shards, n_common).unionByName(
        empty_messages
    )
    return messages.groupBy("receiver").applyInArrow(
        build_shard, from_arrow_schema(_BUILD_OUTPUT_SCHEMA)
    )


def train_trigram_model(
    docs: DataFrame,
    *,
    lexicon_size: int = 1 << 20,
    discount: float = 0.85,
    keep_training: bool = False,
) -> TrigramModel:
    """Train a trigram model on every row of ``docs``.

    A null or empty text counts as one end token. A model trained on no rows gives every text a probability of 1.
    With ``keep_training``, ``score_documents`` can also score these rows without reshuffling most of their trigrams.
    """
    if not 0 <= lexicon_size <= WORD_MASK - _FIRST_WORD or not 0 < discount < 1:
        raise ValueError(
            f"lexicon_size must be at most {WORD_MASK - _FIRST_WORD}, and discount between 0 and 1"
        )
    spark = docs.sparkSession
    n_documents = docs.count()
    partial_counts = map_batches(
        corpus.repartition_if_small(docs).select(corpus.text()),
        _count_words,
        "word long, count long",
    )
    word_counts = corpus.stored(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    lexicon = spark.sparkContext.broadcast(
        entries := _build_lexicon(word_counts, lexicon_size, n_documents)
    )
    n_distinct, n_words = word_counts.agg(F.count("*"), F.sum("count")).first()
    n_tokens = n_documents + (n_words or 0)
    n_shards = shard_count(spark, n_tokens)
    if keep_training:
        blocks = Blocks(
            _encode_documents(docs, lexicon).table.withColumn(
                "block", -1 - F.col("block")
            )
        )
        build_output = corpus.stored(
            _build_tries(blocks, n_shards, lexicon, discount),
            corpus.LARGE_ROW_WRITE_OPTIONS,
        )
        oversized_shards = [
            row.receiver
            for row in build_output.where("is_crowded").select("receiver").collect()
        ]
        training_replies = build_output.where("sender IS NOT NULL").select(
            "sender", "receiver", *VALUE_FIELDS, "rare"
        )
        training = TrainingDocuments(blocks, training_replies, oversized_shards)
    else:
        build_output = corpus.materialize_with_cleanup(
            spark,
            lambda: _build_tries(
                _encode_documents(docs, lexicon), n_shards, lexicon, discount
            ),
            corpus.LARGE_ROW_WRITE_OPTIONS,
        )
        training = None
    tries = build_output.where("sender IS NULL").select("receiver", "tokens", "trie")
    return TrigramModel(
        word_counts,
        tries,
        n_shards,
        lexicon,
        n_tokens,
        n_distinct + (n_documents > 0),
        discount,
        training,
    )


def _unigram_level(model: TrigramModel) -> np.ndarray:
    """Return one row per lexicon id, holding its count and its number of distinct successors."""

    def extract_fanouts(batches: Batches) -> Batches:
        for payload in (payload for batch in batches for payload in batch["trie"]):
            yield pa.record_batch(
                list(Trie.mapped(payload.as_buffer()).first_words()), ["id", "fanout"]
            )

    fanouts_by_id = (
        map_batches(model.tries.select("trie"), extract_fanouts, "id long, fanout long")
        .groupBy("id")
        .sum("fanout")
    )
    ids, n_successors = (
        column.to_numpy() for column in fanouts_by_id.toArrow().columns
    )
    counts = model.lexicon.value[2]
    stats = np.column_stack((counts, np.zeros_like(counts)))
    stats[ids, 1] = n_successors
    return stats


def _answer_requests(batches: Batches) -> Batches:
    """Answer trigram lookup requests. A row with a null sender holds the trie for the requests that follow it."""
    shard = None
    for batch in batches:
        is_trie = batch["sender"].is_null().to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(run_starts(is_trie))
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            if is_trie[start]:
                shard = Trie.mapped(batch["trie"][stop - 1].as_buffer())
            else:
                yield from _build_replies(shard, batch[start:stop]).to_batches()


def _route_trigrams(
    block: int,
    trigrams: Trigrams,
    n_shards: int,
    hot_threshold: int,
    oversized_shards: list[int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Route a block's distinct trigrams to their shards.

    Return the result of ``_sort_by_shard``, plus a mask in shard order of the trigrams answered during training.
    """
    receivers, order = _sort_by_shard(trigrams, n_shards)
    if block >= 0:
        return receivers, order, np.zeros(len(order), bool)
    return (
        receivers,
        order,
        ~(
            _has_hot_prefix(trigrams, hot_threshold)[order]
            | np.isin(receivers, oversized_shards)
        ),
    )


def _query_tries(
    blocks: Blocks, model: TrigramModel, oversized_shards: list[int]
) -> DataFrame:
    """Look up the trigrams not answered during training. Tries with high token counts are replicated to reduce skew."""
    n_shards = model.shards
    n_waves = WAVES
    hot_threshold = BUSY_PAIR
    n_common = len(model.lexicon.value[2])
    n_replicas = F.ceil(F.col("tokens") * n_shards / (2 * model.n_tokens + 1)).alias(
        "copies"
    )
    hot_shards = corpus.stored(
        model.tries.select("receiver", n_replicas).where("copies > 1")
    )
    tries = model.tries.select(
        "receiver",
        "trie",
        F.explode(F.sequence(F.lit(0), F.greatest(n_replicas - 1, F.lit(0)))).alias(
            "copy"
        ),
    )

    def build_requests(wave: int, block: int, rows: pa.RecordBatch) -> pa.RecordBatch:
        trigrams = _extract_trigrams(rows, n_common).distinct()[0]
        receivers, order, is_answered = _route_trigrams(
            block, trigrams, n_shards, hot_threshold, oversized_shards
        )
        should_send = (receivers % n_waves == wave) & ~is_answered
        return _build_trigram_messages(
            block, receivers[should_send], trigrams.take(order[should_send])
        )

    def run_wave(wave: int) -> DataFrame:
        requests = lookup(
            blocks.map(
                partial(build_requests, wave), message_schema("trigrams", "hashes")
            ),
            hot_shards,
            "receiver",
        )
        requests = requests.withColumn(
            "copy", F.pmod(F.xxhash64("sender"), F.coalesce("copies", F.lit(1)))
        ).drop("copies")
        combined_df = requests.unionByName(
            tries.where(F.col("receiver") % n_waves == wave), allowMissingColumns=True
        )
        sorted_df = combined_df.repartition("receiver", "copy").sortWithinPartitions(
            "receiver", "sender"
        )
        return corpus.stored(
            map_batches(
                sorted_df, _answer_requests, message_schema(*VALUE_FIELDS, "rare")
            ),
            corpus.LARGE_ROW_WRITE_OPTIONS,
        )

    return union_all(map(run_wave, range(n_waves)))


def _compute_scores(
    docs: DataFrame, model: TrigramModel, training: TrainingDocuments | None
) -> DataFrame:
    blocks = _encode_documents(docs, model.lexicon)
    n_shards = model.shards
    discount = model.discount
    hot_threshold, oversized_shards, training_replies = BUSY_PAIR, [], []
    if training:
        blocks, oversized_shards = (
            Blocks(blocks.table.unionByName(training.blocks.table)),
            training.crowded,
        )
        # A block reads its replies in sender order, so offset the sender ids to sort the training replies first.
        training_replies = [
            training.replies.withColumn("sender", F.col("sender") - n_shards)
        ]
    smoothed_total = model.n_tokens + 0.5 * (model.n_distinct + 1)
    unigram_level = docs.sparkSession.sparkContext.broadcast(_unigram_level(model))

    def score_block(block: int, rows: pa.RecordBatch, messages: pa.Table) -> pa.Table:
        token_trigrams = _extract_trigrams(rows, len(unigram_level.value))
        trigrams, order, starts = token_trigrams.distinct()
        _, shard_order, is_answered = _route_trigrams(
            block, trigrams, n_shards, hot_threshold, oversized_shards
        )
        reply_order = np.concatenate(
            (shard_order[is_answered], shard_order[~is_answered])
        )
        trigram_to_reply = np.empty_like(reply_order)
        token_to_reply = np.empty_like(order)
        trigram_to_reply[reply_order] = np.arange(len(reply_order))
        token_to_reply[order] = np.repeat(
            trigram_to_reply, np.diff(starts, append=len(order))
        )
        discounted_bigram, bigram_backoff, discounted_trigram = (
            PROBABILITIES[read_reply_field(messages, name, np.uint8)[token_to_reply]]
            for name in VALUE_FIELDS
        )

        # Every word starts a trigram, so the replies cover all rare words in the block.
        word_stats = np.pad(unigram_level.value, ((0, len(trigrams.rare)), (0, 0)))
        first_words = trigrams.ids[reply_order, 0]
        word_stats[first_words[first_words >= trigrams.n_common]] = read_reply_field(
            messages, "rare"
        ).reshape(-1, 2)

        (prev_tokens, tokens, _), doc_lengths = token_trigrams.ids.T, rows[
            "ids"
        ].value_lengths().to_numpy().astype(np.int64)
        counts, n_successors = word_stats.take(tokens, axis=0).T
        unigram_probs = (counts + 0.5) / smoothed_total
        doc_starts = sizes_to_offsets(doc_lengths)[:-1]
        unigram_backoff = np.where(
            counts > 0, discount * n_successors / np.maximum(counts, 1), 1
        )
        bigram_probs = discounted_bigram + np.roll(unigram_backoff, 1) * unigram_probs
        trigram_probs = np.where(
            prev_tokens == _END,
            bigram_probs,
            np.roll(discounted_trigram, 1) + np.roll(bigram_backoff, 1) * bigram_probs,
        )
        # Quantisation error can push a probability slightly above 1.
        clipped_probs = np.minimum(trigram_probs, 1)
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_tokens": doc_lengths,
                "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
                "base_score": np.add.reduceat(np.log10(unigram_probs), doc_starts),
                "score": np.add.reduceat(np.log10(clipped_probs), doc_starts),
            }
        )

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return blocks.receive(
        union_all([*training_replies, _query_tries(blocks, model, oversized_shards)]),
        score_block,
        schema,
    )


def score_documents(
    docs: DataFrame, model: TrigramModel, *, with_training: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities per row.

    ``base_score`` uses unigram probabilities, and ``score`` conditions each token on its predecessors. A null or empty
    text counts as one end token, duplicate rows get identical results, and other columns are ignored.
    ``with_training`` also returns scores for the training rows, which is cheaper than including them in ``docs``.
    """
    if with_training and not model.training:
        raise ValueError(
            "with_training needs a model that was trained with keep_training"
        )
    training = model.training if with_training else None
    return corpus.materialize_with_cleanup(
        docs.sparkSession, lambda: _compute_scores(docs, model, training)
    )
