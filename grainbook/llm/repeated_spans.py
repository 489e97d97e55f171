"""Exact substring deduplication: remove byte spans that also occur in a document with a smaller id.

A *window* is a byte string of the match length. The suffixes of a whole corpus don't fit in a single task, so identical
windows are co-located first:

1. A window's *anchor* (minimizer) is the minimum hash of its half-length substrings, so identical windows have the same
   anchor. A window whose anchor occurs in no other document can't be a duplicate.
2. The remaining windows are assigned a *group* that depends only on their bytes. Consecutive windows in the same group
   form a *passage*, and passages are deduplicated before the shuffle.
3. Groups are hash-partitioned into buckets. Each bucket's passages are split into shards, whose Burrows-Wheeler
   transforms are merged. An interval of rows with a common prefix of the match length is a repeated window.
4. The repeated spans are routed back to the blocks that hold the texts.

Hashes are only used for routing. Matches are determined by comparing bytes.
"""

from collections import defaultdict
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainbook.llm import bwt, corpus
from grainbook.llm.arrays import (
    ngram_hashes,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    rightmost_minima,
    run_starts,
)
from grainbook.llm.batches import to_binary_array, to_list_array, flatten_binary
from grainbook.llm.blocks import Blocks, Tally, read_reply_field

# Skew thresholds. An anchor's load is its number of runs of up to 64 windows. Up to COMMON_LOAD, its group is the 4 KB
# region where it first occurs, so duplicated text stays in long passages. Above that, the anchor gets its own group,
# and above HOT_LOAD each distinct window does. This limits every group to a few megabytes.
COMMON_LOAD = 64
HOT_LOAD = 1 << 14
BUCKET_BYTES = 128 << 10
SHARD_BYTES = 32 << 10

_RUN_WINDOWS = 64
_STRETCH_BITS = 12
_STRIP_WINDOWS = 1 << 14
_REDUCERS = {"documents": np.add, "load": np.add, "stretch": np.minimum}

# UTF-8 never contains this byte.
_SEPARATOR = 0xFF


class _Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor, located by byte offset within a block."""

    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    rows: np.ndarray


def _anchor_runs(rows: pa.RecordBatch, length: int) -> _Runs:
    data, sizes = flatten_binary(rows["text"], np.uint8)
    ends = np.cumsum(sizes)
    n_windows = max(len(data) - length + 1, 0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[ends] = is_boundary[np.maximum(ends - length + 1, 0)] = True
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    # Process in chunks so the hashes stay in the CPU cache.
    for chunk_start in range(0, n_windows, _STRIP_WINDOWS):
        hashes = ngram_hashes(
            data[chunk_start : chunk_start + _STRIP_WINDOWS + length - 1], length // 2
        )
        min_hashes = hashes[rightmost_minima(hashes, length - length // 2 + 1)]
        run_offsets = np.flatnonzero(
            run_starts(min_hashes)
            | is_boundary[chunk_start : chunk_start + len(min_hashes)]
        )
        starts.append(chunk_start + run_offsets)
        anchors.append(min_hashes[run_offsets])
    starts = np.concatenate(starts)
    anchors = mix64(np.concatenate(anchors))
    row_indices = np.searchsorted(ends, starts, "right")
    is_valid = (starts + length <= ends[row_indices]) & rows[
        "doc_id"
    ].is_valid().to_numpy(zero_copy_only=False)[row_indices]
    return _Runs(
        starts[is_valid],
        np.diff(starts, append=n_windows)[is_valid],
        anchors[is_valid],
        row_indices[is_valid],
    )


def _compute_anchor_stats(block: int, runs: _Runs) -> tuple[Tally, np.ndarray]:
    """Return statistics for a block's distinct anchors, and each run's index into those anchors."""
    order = np.argsort(runs.anchors, kind="stable")
    is_first = run_starts(runs.anchors[order])
    first_indices = np.flatnonzero(is_first)
    anchor_indices = np.empty_like(order)
    anchor_indices[order] = np.cumsum(is_first) - 1
    stats = {
        "documents": np.add.reduceat(
            is_first | run_starts(runs.rows[order]), first_indices, dtype=np.int64
        ),
        "load": np.add.reduceat(-(-runs.sizes[order] // _RUN_WINDOWS), first_indices),
        "stretch": block << (31 - _STRETCH_BITS)
        | runs.starts[order[first_indices]] >> _STRETCH_BITS,
    }
    return (runs.anchors[order[first_indices]], stats), anchor_indices


def _extract_passages(
    length: int,
    limits: tuple[int, int],
    block: int,
    rows: pa.RecordBatch,
    mail: pa.Table,
) -> pa.Table:
    """Return a block's distinct passages, each with its offsets in the block and the minimum doc id among them."""
    runs, (data, sizes) = _anchor_runs(rows, length), flatten_binary(
        rows["text"], np.uint8
    )
    (_, local_stats), anchor_indices = _compute_anchor_stats(block, runs)
    doc_counts, load, regions = (
        (local_stats[name] + read_reply_field(mail, name))[anchor_indices]
        for name in _REDUCERS
    )
    is_common, is_hot = (load > limit for limit in limits)
    raw, offsets = data.tobytes(), defaultdict(list)

    non_hot_runs = np.flatnonzero((doc_counts > 1) & ~is_hot)
    groups = np.where(is_common, runs.anchors.view(np.int64), regions)[non_hot_runs]
    starts = runs.starts[non_hot_runs]
    stops = runs.starts[non_hot_runs] + runs.sizes[non_hot_runs]
    is_start = run_starts(groups) | (starts != np.roll(stops, 1))
    for group, start, stop in np.column_stack(
        (groups[is_start], starts[is_start], stops[np.roll(is_start, -1)])
    ).tolist():
        offsets[group, raw[start : stop + length - 1]].append(start)
    hot_mask = (doc_counts > 1) & is_hot
    for start in concat_ranges(runs.starts[hot_mask], runs.sizes[hot_mask]).tolist():
        offsets[None, raw[start : start + length]].append(start)

    offset_lists = pa.array(list(offsets.values()), pa.list_(pa.int32()))
    doc_ids = _doc_ids_at(rows, sizes, offset_lists.flatten().to_numpy())
    return pa.table(
        {
            "group": pa.array([group for group, _ in offsets], pa.int64()),
            "passage": pa.array([passage for _, passage in offsets], pa.binary()),
            "first_doc": np.minimum.reduceat(
                doc_ids, offset_lists.offsets.to_numpy()[:-1]
            ),
            "receiver": np.full(len(offset_lists), block),
            "offsets": offset_lists,
        }
    )


def _doc_ids_at(
    rows: pa.RecordBatch, sizes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return (
        rows["doc_id"]
        .fill_null(0)
        .to_numpy()[np.searchsorted(np.cumsum(sizes), offsets, "right")]
    )


def _merge_spans(starts: np.ndarray, stops: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Merge overlapping or adjacent spans in concatenated texts, and return each text's spans relative to its start."""
    order = np.argsort(starts)
    text_offsets = sizes_to_offsets(sizes)
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    text_indices = np.searchsorted(text_offsets, starts, "right") - 1
    is_start = run_starts(text_indices) | (starts > np.roll(stops, 1))
    bounds = [
        bound - text_offsets[text_indices[is_start]]
        for bound in (starts[is_start], stops[np.roll(is_start, -1)])
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "stop"])
    return to_list_array(
        spans, np.bincount(text_indices[is_start], minlength=len(sizes))
    )


def _span_bounds(spans: pa.ListArray, base_offsets: np.ndarray) -> list[np.ndarray]:
    """Return the starts and stops of all spans, with each list of spans shifted by its base offset."""
    shifts = np.repeat(base_offsets, spans.value_lengths().to_numpy())
    return [bound.to_numpy() + shifts for bound in spans.flatten().flatten()]


def _find_repeats_in_bucket(
    length: int, shard_bytes: int, passages: pa.Table
) -> pa.Table:
    """Add a ``spans`` column covering the windows that also occur in a passage with a smaller ``first_doc``."""
    _, group_indices, group_sizes = np.unique(
        passages["group"].to_numpy(), return_inverse=True, return_counts=True
    )
    # Identical windows share a group, so the only passage in a group can't match another passage.
    data, sizes = flatten_binary(
        pc.if_else(group_sizes[group_indices] > 1, passages["passage"], b""), np.uint8
    )
    text = np.insert(data, np.cumsum(sizes), _SEPARATOR)
    passage_offsets = sizes_to_offsets(sizes + 1)
    shard_starts = passage_offsets[:-1][run_starts(passage_offsets[:-1] // shard_bytes)]
    transforms, suffix_arrays = zip(
        *(bwt.transform(shard, length) for shard in np.split(text, shard_starts[1:]))
    )
    interleave, lcp = bwt.merge(transforms, length)

    suffixes = bwt.apply_interleave(
        interleave, np.concatenate([a + b for a, b in zip(shard_starts, suffix_arrays)])
    )
    passage_indices = sizes_to_segment_ids(sizes + 1)[suffixes]
    doc_ids = passages["first_doc"].to_numpy()[passage_indices]
    is_interval_start = lcp < length
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_interval_start))[
        np.cumsum(is_interval_start) - 1
    ]
    repeat_starts = suffixes[
        (doc_ids > min_doc_ids)
        & (suffixes + length < passage_offsets[passage_indices + 1])
    ]
    return passages.drop_columns("bucket").append_column(
        "spans", _merge_spans(repeat_starts, repeat_starts + length, sizes + 1)
    )


def _remove_block_spans(
    block: int, rows: pa.RecordBatch, findings: pa.Table
) -> pa.Table:
    """Remove a whole passage if a document with a smaller id also contains it, otherwise only its repeated spans."""
    data, sizes = flatten_binary(rows["text"], np.uint8)
    offset_lists = findings["offsets"].combine_chunks()
    offsets = offset_lists.flatten().to_numpy().astype(np.int64)
    passage_indices = sizes_to_segment_ids(offset_lists.value_lengths().to_numpy())
    is_duplicate = (
        _doc_ids_at(rows, sizes, offsets)
        > findings["first_doc"].to_numpy()[passage_indices]
    )
    full_spans = (
        offsets[is_duplicate],
        offsets[is_duplicate]
        + findings["size"].to_numpy()[passage_indices[is_duplicate]],
    )
    partial_spans = _span_bounds(
        findings["spans"].combine_chunks().take(passage_indices[~is_duplicate]),
        offsets[~is_duplicate],
    )
    spans = _merge_spans(*map(np.concatenate, zip(full_spans, partial_spans)), sizes)

    starts, stops = _span_bounds(spans, sizes_to_offsets(sizes)[:-1])
    boundaries = np.concatenate(
        ([0], np.column_stack((starts, stops)).ravel(), [len(data)])
    )
    kept_bytes = data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    n_removed = np.diff(sizes_to_offsets(stops - starts)[spans.offsets.to_numpy()])
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": sizes,
            "n_removed": n_removed,
            "spans": spans,
            "kept": to_binary_array(kept_bytes, sizes - n_removed),
        }
    )


def remove_repeated_spans(docs: DataFrame, *, length: int = 50) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as byte offsets
    (start, stop), the ``kept`` bytes, and those bytes decoded as ``text``. A partially removed character is replaced
    with U+FFFD.

    Substrings are matched against the original input and never cross document boundaries. Rows with the same id are
    not deduplicated against each other, and rows with a null id are excluded from matching. Other columns are ignored.
    """
    if not 2 <= length <= _STRIP_WINDOWS:
        raise ValueError(f"length must be between 2 and {_STRIP_WINDOWS}")
    spans_ddl = "spans array<struct<start: long, stop: long>>"
    blocks = Blocks.of(docs.select(corpus.doc_id(), corpus.text()))
    anchor_stats = blocks.combine_tallies(
        lambda block, rows: _compute_anchor_stats(block, _anchor_runs(rows, length))[0],
        _REDUCERS,
        bytes_per_key=length // 4 + 1,
    )
    raw_passages = blocks.receive(
        anchor_stats,
        partial(_extract_passages, length, (COMMON_LOAD, HOT_LOAD)),
        "group long, passage binary, first_doc long, receiver long, offsets array<int>",
    )
    passages = corpus.stored(
        raw_passages.withColumn("group", F.coalesce("group", F.xxhash64("passage")))
    )

    distinct_passages = corpus.stored(
        passages.groupBy("group", "passage").agg(F.min("first_doc").alias("first_doc"))
    )
    n_buckets = (
        distinct_passages.agg(F.sum(F.length("passage"))).first()[0] or 0
    ) // BUCKET_BYTES + 1
    shard_bytes = SHARD_BYTES
    repeats = (
        distinct_passages.withColumn(
            "bucket", F.pmod(F.xxhash64("group"), F.lit(n_buckets))
        )
        # Set an explicit partition count, since AQE would otherwise coalesce these small partitions.
        .repartition(corpus.shuffle_partitions(docs.sparkSession), "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _find_repeats_in_bucket(length, shard_bytes, bucket),
            f"group long, passage binary, first_doc long, {spans_ddl}",
        )
    )
    findings = corpus.stored(
        passages.drop("first_doc")
        .join(repeats, ["group", "passage"])
        .select(
            "receiver",
            "offsets",
            F.length("passage").alias("size"),
            "first_doc",
            "spans",
        )
    )
    cleaned = blocks.receive(
        findings,
        _remove_block_spans,
        f"doc_id long, n_bytes long, n_removed long, {spans_ddl}, kept binary",
    )
    return cleaned.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))
