"""Shuffle n-grams in packed arrays instead of one per row.

A corpus has about as many n-grams as words, and a Spark row for each takes several times the size of the text. So
documents are stored in *blocks* of a few megabytes. Each block aggregates its n-grams to distinct keys and sends them
to *shards* of the key space, as one *message* per shard: a row whose binary columns hold arrays. Replies preserve the
order of the request, so neither needs to carry document ids. A block sends each key once, regardless of its frequency.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainbook.llm.arrays import run_starts
from grainbook.llm.batches import (
    CHUNK_BYTES,
    Batches,
    to_binary_array,
    rechunk_batches,
    flatten_binary,
    map_batches,
)
from grainbook.llm.corpus import (
    LARGE_ROW_WRITE_OPTIONS,
    shuffle_partitions,
    repartition_if_small,
    stored,
)

BLOCK_BYTES = CHUNK_BYTES
SHARD_KEYS = 1_000_000

# A block's partial aggregates: its distinct 64-bit hashes in ascending order, and named arrays of 64-bit values.
Tally = tuple[np.ndarray, dict[str, np.ndarray]]


def shard_count(spark: SparkSession, keys: int) -> int:
    return max(keys // SHARD_KEYS + 1, shuffle_partitions(spark))


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition hashes into shards, so that sorted hashes get non-decreasing shard ids."""
    return ((hashes >> 32) * num_shards >> 32).view(np.int64)


def message_schema(*fields: str) -> str:
    return ", ".join(
        ["sender long", "receiver long", *(f"{name} binary" for name in fields)]
    )


def build_messages(
    sender: int, receivers: np.ndarray, **fields: np.ndarray
) -> pa.RecordBatch:
    """Build one message per run of equal receivers, containing the matching slice of every field."""
    starts = np.flatnonzero(run_starts(receivers))
    sizes = np.diff(starts, append=len(receivers))
    routing_columns = {
        "sender": np.full(len(starts), sender),
        "receiver": receivers[starts],
    }
    return pa.record_batch(
        routing_columns
        | {name: to_binary_array(values, sizes) for name, values in fields.items()}
    )


def replies(
    requests: pa.Table | pa.RecordBatch, sizes: np.ndarray, **fields: np.ndarray
) -> pa.Table:
    """Build one reply per request, addressed to its sender."""
    routing_columns = {"sender": requests["receiver"], "receiver": requests["sender"]}
    return pa.table(
        routing_columns
        | {name: to_binary_array(values, sizes) for name, values in fields.items()}
    )


def read_reply_field(
    messages: pa.Table, field: str, dtype: type = np.int64
) -> np.ndarray:
    """Concatenate one field of the replies to a block, in shard order."""
    return flatten_binary(
        messages.select(["sender", field]).sort_by("sender")[field], dtype
    )[0]


def _serialize_batch(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_blocks(
    blocks: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch]]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for block_id, payload in zip(blocks["block"].to_pylist(), blocks["rows"]):
        yield block_id, pa.ipc.open_stream(
            payload.as_py(), options=options
        ).read_next_batch()


@dataclass(frozen=True)
class Blocks:
    """A materialized table of blocks whose ids and contents are stable across tasks and repeated reads."""

    table: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        encode: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
    ) -> "Blocks":
        """Materialize ``docs`` as blocks, applying ``encode`` to each if given. ``text`` must not be null."""
        max_bytes = BLOCK_BYTES

        def pack_blocks(batches: Batches) -> Batches:
            for block_id, rows in enumerate(
                rechunk_batches(batches, max_bytes),
                TaskContext.get().partitionId() << 20,
            ):
                text_bytes = rows["text"].nbytes
                payload = _serialize_batch(encode(rows) if encode else rows)
                yield pa.record_batch(
                    {"block": [block_id], "text_bytes": [text_bytes], "rows": [payload]}
                )

        return cls(
            stored(
                map_batches(
                    repartition_if_small(docs),
                    pack_blocks,
                    "block long, text_bytes long, rows binary",
                ),
                LARGE_ROW_WRITE_OPTIONS,
            )
        )

    def text_bytes(self) -> int:
        return self.table.agg(F.sum("text_bytes")).first()[0] or 0

    def map(
        self, func: Callable[[int, pa.RecordBatch], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block's id and rows."""

        def apply_to_blocks(batches: Batches) -> Batches:
            return (
                func(block_id, rows)
                for batch in batches
                for block_id, rows in _deserialize_blocks(batch)
            )

        return map_batches(self.table, apply_to_blocks, schema)

    def receive(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.RecordBatch, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block's id, rows and incoming ``messages``, cogrouped on ``receiver``."""

        def apply_to_block(block: pa.Table, block_messages: pa.Table) -> pa.Table:
            return func(*next(_deserialize_blocks(block)), block_messages)

        return (
            self.table.groupBy("block")
            .cogroup(messages.groupBy("receiver"))
            .applyInArrow(apply_to_block, schema)
        )

    def combine_tallies(
        self,
        aggregate_block: Callable[[int, pa.RecordBatch], Tally],
        reducers: Mapping[str, np.ufunc],
        bytes_per_key: int,
    ) -> DataFrame:
        """Return replies with the deltas to add to each block's partial aggregates to get the corpus-wide values.

        Only the low 32 bits of a key are sent to its shard, so one key in several thousand collides and is aggregated
        with another. All blocks still get the same values for the same key, and sums are never underestimated.
        """
        num_shards = shard_count(
            self.table.sparkSession, self.text_bytes() // bytes_per_key
        )

        def build_requests(block_id: int, rows: pa.RecordBatch) -> pa.RecordBatch:
            keys, aggregates = aggregate_block(block_id, rows)
            return build_messages(
                block_id,
                assign_shards(keys, num_shards),
                keys=keys.astype(np.uint32),
                **aggregates,
            )

        def reduce_shard(requests: pa.Table) -> pa.Table:
            keys, sizes = flatten_binary(requests["keys"], np.uint32)
            order = np.argsort(keys)
            starts = np.flatnonzero(run_starts(keys[order]))
            senders_per_key = np.diff(starts, append=len(keys))
            deltas = {}
            for name, reducer in reducers.items():
                partials = flatten_binary(requests[name], np.int64)[0][order]
                deltas[name] = np.empty_like(partials)
                deltas[name][order] = (
                    np.repeat(reducer.reduceat(partials, starts), senders_per_key)
                    - partials
                )
            return replies(requests, sizes, **deltas)

        requests_df = self.map(build_requests, message_schema("keys", *reducers))
        return requests_df.groupBy("receiver").applyInArrow(
            reduce_shard, message_schema(*reducers)
        )
