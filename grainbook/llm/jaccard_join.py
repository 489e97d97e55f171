"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

Based on Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008). With shingles in
a global order, rarest first, two similar sets must share a shingle in their prefixes, so sets are joined on those. A
candidate pair must pass the length, positional and suffix filters, and is then verified once.

A group of n near duplicates has n * n edges, but n are enough to connect it. So identical sets are deduplicated, and
sets in the same connected component are never paired. While many pairs remain, the sets containing each shingle are
compared only with a few pivots, whose number grows with each pass. The final pass checks every candidate pair that
still spans two components, so the groups equal the connected components of the full similarity graph.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainbook.llm import corpus
from grainbook.llm.arrays import (
    ngram_hashes,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)
from grainbook.llm.batches import Batches, map_batches, split_words
from grainbook.llm.blocks import Blocks, Tally, read_reply_field
from grainbook.operators.components import connected_components, contract_vertices
from grainbook.operators.frames import summarize, union_all
from grainbook.operators.joins import (
    fits_broadcast,
    lookup,
    materialize_compactly,
    salted_join,
)
from grainbook.sources.scratch import materialize, materialize_outcome

# Factor by which the number of pivots grows with each pass.
PIVOT_GROWTH = 4

# A token packs a shingle's frequency rank, 2 * log2(frequency), above this many bits of its hash. Tokens therefore sort
# rarest first, and those of rank 0 occur in no other set. Set ids store the set's novelty in the same high bits.
_LOW_BITS = 57
_TOP_RANK = 63
_SUFFIX_PROBES = 16
_BYTES_PER_WORD = 6

# Similar sets compress so well that the compressed file size would be a poor estimate of the broadcast size.
_UNCOMPRESSED_WRITE_OPTIONS = corpus.LARGE_ROW_WRITE_OPTIONS | {"compression": "none"}


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (``words``) and the minimum Jaccard similarity (``percent``) for two documents to match."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent between 1 and 100")

    def needed_overlap(self, size: str, other_size: str) -> Column:
        return F.expr(
            f"({self.percent} * ({size} + {other_size}) + {99 + self.percent}) DIV {100 + self.percent}"
        )


def _hash_shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the count per text. A text with some but too few words is padded to one shingle."""
    words = split_words(texts)
    padded_sizes = np.where(words.counts > 0, np.maximum(words.counts, length), 0)
    starts = sizes_to_offsets(padded_sizes)[:-1]
    word_hashes = np.zeros(padded_sizes.sum(), np.uint64)
    word_hashes[concat_ranges(starts, words.counts)] = words.hashes[words.sequence]
    counts = np.maximum(padded_sizes - length + 1, 0)
    return ngram_hashes(word_hashes, length)[concat_ranges(starts, counts)], counts


def _count_shingles(length: int, block: int, rows: pa.RecordBatch) -> Tally:
    hashes, counts = np.unique(
        _hash_shingles(rows["text"], length)[0], return_counts=True
    )
    return hashes, {"count": counts}


def _build_ranked_sets(
    similarity: SimilarityConfig, block: int, rows: pa.RecordBatch, mail: pa.Table
) -> pa.Table:
    """Return each document's set size and, if its prefix has a non-unique token, its digest and non-unique tokens.

    Such sets also get a novelty score, based on the fraction of their tokens that are much rarer than the median
    token. It is low for a text that other documents are variants of.
    """
    shingles, counts = _hash_shingles(rows["text"], similarity.words)
    hashes, inverse, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    ranks = np.minimum(
        2 * np.log2(frequencies + read_reply_field(mail, "count")), _TOP_RANK
    ).astype(np.int64)
    all_tokens = (ranks << _LOW_BITS | (hashes >> (64 - _LOW_BITS)).view(np.int64))[
        inverse
    ]

    def summarize_set(tokens: np.ndarray) -> tuple:
        tokens = np.sort(tokens)
        tokens = tokens[run_starts(tokens)]
        shared_tokens = tokens[tokens.searchsorted(1 << _LOW_BITS) :]
        if not len(shared_tokens) or 100 * len(
            shared_tokens
        ) < similarity.percent * len(tokens):
            return len(tokens), None, None, None
        num_novel = tokens.searchsorted(
            (tokens[len(tokens) // 2] >> _LOW_BITS) - 1 << _LOW_BITS
        )
        return (
            len(tokens),
            xxhash.xxh3_128_digest(tokens),
            2 * _TOP_RANK * num_novel // len(tokens),
            shared_tokens,
        )

    column_values = zip(
        *map(summarize_set, np.split(all_tokens, np.cumsum(counts)[:-1]))
    )
    column_types = {
        "size": pa.int64(),
        "digest": pa.binary(),
        "novelty": pa.int64(),
        "tokens": pa.list_(pa.int64()),
    }
    columns = {
        name: pa.array(values, dtype)
        for (name, dtype), values in zip(column_types.items(), column_values)
    }
    return pa.table({"doc_id": rows["doc_id"], "content": rows["content"], **columns})


def _build_prefix_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one posting per shared token in each set's prefix. ``rest`` is the suffix length, including that token."""
    prefix = f"slice(tokens, 1, size(tokens) + 1 - ({similarity.percent} * size + 99) DIV 100)"
    postings = sets.selectExpr(
        "id",
        "size",
        "size(tokens) AS shared",
        f"posexplode({prefix}) AS (place, token)",
    )
    return postings.selectExpr(
        "token", "id", "size", "shared - place AS rest", "id AS component"
    )


def _filter_active_postings(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the postings that could still connect two components, adding their token's posting count as ``crowd``.

    Every such edge has an endpoint ``outside`` the component with the most postings for the token.
    """
    component_stats = summarize(
        postings, ["token", "component"], "count(*) AS sets", "min(size) AS smallest"
    )
    token_stats = summarize(
        component_stats,
        ["token"],
        "count(*) AS components",
        "sum(sets) AS crowd",
        "min(smallest) AS smallest",
        "max_by(component, sets) AS largest",
    )
    cross_component_postings = lookup(
        postings, materialize(token_stats.filter("components > 1")), "token", "inner"
    )
    active_postings = cross_component_postings.filter(
        F.col("rest") >= similarity.needed_overlap("size", "smallest")
    )
    return materialize_compactly(
        active_postings.selectExpr(
            *postings.columns, "crowd", "component != largest AS outside"
        )
    )


def _select_pivots(postings: DataFrame, num_buckets: int) -> DataFrame:
    """For each token, select the set with the lowest novelty in each of ``num_buckets`` hash buckets."""
    aggregations = [
        f"min_by({name}, id) AS {name}" for name in ("id", "size", "rest", "component")
    ]
    return materialize(
        summarize(
            postings,
            ["token", f"pmod(xxhash64(id), {num_buckets}) AS lane"],
            *aggregations,
        )
    )


def _find_candidate_pairs(
    probes: DataFrame, postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the cross-component set pairs that share a prefix token and pass the length and positional filters."""
    join_sides = [
        df.selectExpr("token", f"struct(id, size, rest, component) AS {name}")
        for name, df in (("x", probes), ("y", postings))
    ]
    token_matches = (
        salted_join(*join_sides, ["token"], "x.id", "y.id")
        .withColumn("needed", similarity.needed_overlap("x.size", "y.size"))
        .filter("x.component != y.component")
        .filter(
            f"100 * least(x.size, y.size) >= {similarity.percent} * greatest(x.size, y.size)"
        )
        .filter("least(x.rest, y.rest) >= needed")
        .selectExpr("least(x, y) AS x", "greatest(x, y) AS y", "needed")
    )
    group_keys = [
        "x.id AS a",
        "y.id AS b",
        "x.component AS a_component",
        "y.component AS b_component",
        "needed",
    ]
    return summarize(
        token_matches, group_keys, "max(x.rest) AS a_rest", "max(y.rest) AS b_rest"
    )


def suffix_overlap_bound(a: np.ndarray, b: np.ndarray) -> int:
    """Return an upper bound on the overlap of two sorted sets by partitioning both at probe tokens from ``a``."""
    probe_indexes = np.arange(1, _SUFFIX_PROBES) * len(a) // _SUFFIX_PROBES
    boundaries = np.array(
        [[0, *probe_indexes, len(a)], [0, *b.searchsorted(a[probe_indexes]), len(b)]]
    )
    return int(np.diff(boundaries).min(axis=0).sum())


def _count_overlap(
    a: np.ndarray, b: np.ndarray, a_rest: int, b_rest: int, needed: int
) -> int:
    """Return the intersection size of two sets, or 0 if their suffixes starting at the join token rule out a match."""
    upper_bound = min(len(a) - a_rest, len(b) - b_rest) + suffix_overlap_bound(
        a[-a_rest:], b[-b_rest:]
    )
    return (
        np.count_nonzero(b.take(b.searchsorted(a), mode="clip") == a)
        if upper_bound >= needed
        else 0
    )


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Filter materialized candidate pairs to those that meet the similarity threshold, adding their ``overlap``."""
    passthrough_columns = ["a", "b", "a_component", "b_component"]

    def verify_pairs(batches: Batches) -> Batches:
        for batch in batches:
            tokens = [
                (row.values.to_numpy() for row in batch[name])
                for name in ("a_tokens", "b_tokens")
            ]
            filter_args = [
                batch[name].to_pylist() for name in ("a_rest", "b_rest", "needed")
            ]
            overlaps = np.fromiter(
                map(_count_overlap, *tokens, *filter_args), np.int64, len(batch)
            )
            yield batch.select(passthrough_columns).append_column(
                "overlap", pa.array(overlaps)
            ).filter(overlaps >= filter_args[-1])

    def join_tokens(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        tokens = sets.selectExpr(f"id AS {side}", f"tokens AS {side}_tokens")
        if fits_broadcast(rows):
            return tokens.join(F.broadcast(rows), side)
        return salted_join(rows, tokens, [side], other_side, side)

    pairs_with_tokens = join_tokens(
        materialize(join_tokens(pairs, "b", "a"), _UNCOMPRESSED_WRITE_OPTIONS), "a", "b"
    )
    return materialize(
        map_batches(
            pairs_with_tokens,
            verify_pairs,
            ", ".join(f"{name} long" for name in [*passthrough_columns, "overlap"]),
        )
    )


def _iter_component_merges(
    sets: DataFrame, similarity: SimilarityConfig
) -> Iterator[DataFrame]:
    """For each pass that finds edges, yield a mapping from old component (``vertex``) to new component (``merged``)."""
    active_postings = _filter_active_postings(
        _build_prefix_postings(sets, similarity), similarity
    )
    checked_pairs = []
    num_buckets = 1
    is_stalled = False
    while True:
        num_postings, num_remaining_pairs = active_postings.selectExpr(
            "count(*)", "sum(crowd) FILTER (WHERE outside)"
        ).first()
        if not num_remaining_pairs:
            return
        is_final_pass = (
            is_stalled
            or num_remaining_pairs <= PIVOT_GROWTH * num_buckets * num_postings
        )
        candidates = _find_candidate_pairs(
            (
                active_postings.filter("outside")
                if is_final_pass
                else _select_pivots(active_postings, num_buckets)
            ),
            active_postings,
            similarity,
        )
        checked_pairs.append(
            materialize(
                candidates.join(union_all(checked_pairs), ["a", "b"], "left_anti")
                if checked_pairs
                else candidates
            )
        )
        edges = _verified(checked_pairs[-1], sets).selectExpr(
            "a_component AS a", "b_component AS b"
        )
        is_stalled = edges.isEmpty()
        num_buckets = num_buckets * PIVOT_GROWTH
        if not is_stalled:
            merges = materialize(
                connected_components(edges).withColumnRenamed("component", "merged")
            )
            yield merges
        if is_final_pass:
            return
        if not is_stalled:
            active_postings = _filter_active_postings(
                contract_vertices(
                    active_postings.drop("crowd", "outside"), "component", merges
                ),
                similarity,
            )


def _key(content: Column) -> Column:
    """Build a document key from the id and content hash. Only duplicates share a key; keys sort by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"), corpus.doc_id(), content.alias("content")
    ).alias("key")


def _members_and_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return ``key``, ``size`` and ``digest`` per document, and an ``id``, the tokens and the lowest key per digest."""

    def build_members() -> DataFrame:
        blocks = Blocks.of(
            docs.select(corpus.doc_id(), corpus.content(), corpus.text())
        )
        count_deltas = blocks.combine_tallies(
            partial(_count_shingles, similarity.words),
            {"count": np.add},
            _BYTES_PER_WORD,
        )
        schema = "doc_id long, content long, size long, digest binary, novelty long, tokens array<long>"
        ranked_sets = blocks.receive(
            count_deltas, partial(_build_ranked_sets, similarity), schema
        )
        return ranked_sets.select(
            _key(F.col("content")), "size", "digest", "novelty", "tokens"
        )

    members = materialize_outcome(
        docs.sparkSession, build_members, corpus.LARGE_ROW_WRITE_OPTIONS
    )
    aggregations = [
        f"first({name}) AS {name}" for name in ("size", "novelty", "tokens")
    ]
    sets = summarize(
        members.filter("digest IS NOT NULL"),
        ["digest"],
        "min(key) AS key",
        *aggregations,
    )
    set_id = F.shiftleft("novelty", _LOW_BITS) + F.monotonically_increasing_id()
    return members.select("key", "size", "digest"), materialize(
        sets.withColumn("id", set_id), corpus.LARGE_ROW_WRITE_OPTIONS
    )


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, its set ``size``, and the lowest key in its group as ``first``.

    ``first`` is null for rows pruned before the join because they cannot match any other row.
    """

    def compute_groups() -> DataFrame:
        members, sets = _members_and_sets(docs, similarity)
        set_components = sets.selectExpr("id AS component", "digest", "key")
        for merges in _iter_component_merges(sets, similarity):
            set_components = materialize_compactly(
                contract_vertices(set_components, "component", merges)
            )
        representatives = materialize(
            summarize(set_components, ["component"], "min(key) AS first")
        )
        representative_by_digest = materialize(
            lookup(set_components, representatives, "component").select(
                "digest", "first"
            )
        )
        grouped_members = lookup(
            members.filter("digest IS NOT NULL"), representative_by_digest, "digest"
        )
        return grouped_members.unionByName(
            members.filter("digest IS NULL"), allowMissingColumns=True
        ).drop("digest")

    return corpus.materialize_with_cleanup(docs.sparkSession, compute_groups)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return similar pairs as ``doc_id``, an ``other_id`` that sorts after it, and their ``jaccard`` similarity.

    Documents with identical shingle sets are represented by the one with the lowest key. It gets a row with similarity
    1 for each of the others, and one row for each other set it matches. When many distinct texts are similar, this is
    far more expensive than ``near_duplicate_groups``. See that function for how edge cases are handled.
    """

    def compute_pairs() -> DataFrame:
        members, sets = _members_and_sets(docs, similarity)
        postings = _filter_active_postings(
            _build_prefix_postings(sets, similarity), similarity
        )
        edges = _verified(
            materialize(_find_candidate_pairs(postings, postings, similarity)), sets
        )
        for side in ("a", "b"):
            set_metadata = sets.selectExpr(
                f"id AS {side}", f"key AS {side}_key", f"size AS {side}_size"
            )
            edges = materialize(lookup(edges, set_metadata, side))
        representatives = sets.selectExpr("digest", "key AS first")
        duplicates = lookup(
            members.filter("digest IS NOT NULL"), representatives, "digest"
        ).filter("key != first")
        return edges.selectExpr(
            "least(a_key, b_key).doc_id AS doc_id",
            "greatest(a_key, b_key).doc_id AS other_id",
            "overlap / (a_size + b_size - overlap) AS jaccard",
        ).union(duplicates.selectExpr("first.doc_id", "key.doc_id", "1D"))

    return corpus.materialize_with_cleanup(docs.sparkSession, compute_pairs)


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, set size (``n_shingles``) and the lowest id in its component (``component_id``).

    Words are compared after ASCII lowercasing, and shingles by 57-bit hash. A text shorter than the shingle length
    forms one shingle; a text with no words has no shingles and matches nothing. Rows that share an id match only if
    their texts do. Rows with a null id are matched like any other, and ``component_id`` is null if every id in the
    group is null. Other columns are ignored.
    """
    return _assign_groups(docs, similarity).selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "coalesce(first, key).doc_id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row from each group of ``near_duplicate_groups``.

    The row with the lowest id is kept (nulls last), with ties broken by the lowest text hash. If that row has exact
    duplicates, only one copy is kept. Rows with no words are always kept.
    """
    key_counts = summarize(
        _assign_groups(docs, similarity).filter("first IS NOT NULL"),
        ["key", "first"],
        "count(*) AS repeats",
    )
    duplicate_keys = corpus.stored(
        key_counts.filter("key != first OR repeats > 1").selectExpr(
            "key", "key = first AS is_first"
        )
    )
    keyed_docs = docs.select(corpus.row_struct(), _key(corpus.content()))
    deduplicated = keyed_docs.join(duplicate_keys, "key", "left_anti")
    repeated_representatives = duplicate_keys.filter("is_first")
    if not repeated_representatives.isEmpty():
        deduplicated = deduplicated.unionByName(
            keyed_docs.join(
                repeated_representatives, "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return corpus.restored(deduplicated)
