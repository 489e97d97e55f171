import math
import mmap
import random
import zlib
from collections import Counter
from dataclasses import replace

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from grainbook.llm import elias_fano, trie, trigram_model
from grainbook.llm.duckdb_sql import UNIGRAM_SCORES_SQL
from grainbook.llm.queries import trigram_scores
from grainbook.llm.trigram_model import score_documents, train_trigram_model
from tests.llm.corpora import Doc, to_multiset, read_sample_docs, words
from tests.support.compare import assert_same_rows
from tests.support.meters import measure_shuffle_bytes

END, RARE, DISCOUNT = " end", " rare", 0.85


def quantise(probability: float) -> float:
    return (
        trie.PROBABILITIES[round(math.sqrt(-math.log10(probability) / trie.LOG_STEP))]
        if probability > 0
        else 0
    )


def reference_scores(
    train_docs: list[Doc], docs: list[Doc], lexicon_size: int
) -> list[tuple]:
    counts = Counter(word for doc in train_docs for word in words(doc.text, lower=True))
    count_cutoff = [*sorted(counts.values(), reverse=True)[lexicon_size:], 0][0]
    lexicon = {END, *(word for word, count in counts.items() if count > count_cutoff)}
    counts[END] = len(train_docs)
    total = counts.total() + 0.5 * (len(counts) + 1)
    unigram_probs = {word: (counts[word] + 0.5) / total for word in lexicon}
    unigram_probs[RARE] = 1 - sum(unigram_probs.values())

    def to_symbols(doc: Doc) -> list[str]:
        return [
            END,
            *(
                word if word in lexicon else RARE
                for word in words(doc.text, lower=True)
            ),
            END,
        ]

    gram_counts = Counter(
        gram
        for s in map(to_symbols, train_docs)
        for gram in (*zip(s, s[1:]), *zip(s, s[1:], s[2:]))
    )
    context_counts = Counter()
    distinct_successors = Counter()
    for gram, count in gram_counts.items():
        context_counts[gram[:-1]] += count
        distinct_successors[gram[:-1]] += 1

    def probability(gram: tuple) -> float:
        if len(gram) == 1:
            return unigram_probs[gram[0]]
        if not context_counts[context := gram[:-1]]:
            return probability(gram[1:])
        backoff = DISCOUNT * distinct_successors[context] / context_counts[context]
        discounted_prob = quantise(
            (gram_counts[gram] - DISCOUNT) / context_counts[context]
        )
        return discounted_prob + (
            quantise(backoff) if len(gram) == 3 else backoff
        ) * probability(gram[1:])

    results = []
    for doc in docs:
        tokens, symbols = [*words(doc.text, lower=True), END], to_symbols(doc)
        base_score = sum(math.log10((counts[token] + 0.5) / total) for token in tokens)
        gains = (
            min(probability(tuple(symbols[max(n - 2, 0) : n + 1])), 1)
            / unigram_probs[symbols[n]]
            for n in range(1, len(symbols))
        )
        n_known = sum(counts[token] > 0 for token in tokens)
        results.append(
            (
                doc.doc_id,
                len(tokens),
                n_known,
                base_score,
                base_score + sum(map(math.log10, gains)),
            )
        )
    return results


@given(st.lists(st.integers(0, 5) | st.integers(0, 2**40), min_size=1, max_size=300))
def test_elias_fano_round_trip_and_successor_lookup(gaps):
    values = np.cumsum(gaps)
    sequence = elias_fano.EliasFano(elias_fano.encode(values))
    assert (sequence[np.arange(len(values))] == values).all()
    targets = np.concatenate(([0], values, values + 1, values // 2, values * 3))
    indexes, is_equal = sequence.successors(targets)
    assert (indexes == values.searchsorted(targets)).all() and (
        is_equal == np.isin(targets, values)
    ).all()


def test_trie_is_compact_and_readable_via_mmap(tmp_path):
    ids = np.random.default_rng(0).integers(0, 60, (3, 100_000))
    trigrams, counts = np.unique(
        (ids[0] << trie.WORD_BITS | ids[1]) << trie.WORD_BITS | ids[2],
        return_counts=True,
    )
    path = tmp_path / "shard.trie"
    assert path.write_bytes(
        trie.build(trigrams, counts, np.bincount(ids[0]), DISCOUNT)
    ) < 1.7 * len(trigrams)
    with path.open("rb") as file:
        shard = trie.Trie(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
    queries = np.concatenate(
        (trigrams + 1, trigrams + 61, trigrams + (61 << trie.WORD_BITS), trigrams)
    )
    assert (
        (trie.PROBABILITIES[shard.look_up(queries)["trigram"]] > 0)
        == np.isin(queries, trigrams)
    ).all()


def test_edge_case_documents_match_reference(table, docs):
    scores_df = score_documents(table(docs), train_trigram_model(table(docs[::2])))
    assert_same_rows(scores_df, reference_scores(docs[::2], docs, 1 << 20))


def test_small_lexicon_with_skewed_bigram(table, docs, in_small_parts):
    docs = [
        *docs,
        *(
            Doc(1000 + n, " ".join(f"of the w{n * step}" for step in range(200)))
            for n in range(70)
        ),
    ]
    model = train_trigram_model(table(docs[10:]), lexicon_size=300)
    assert (
        model.tries.filter(f"tokens > {2 * model.n_tokens / model.shards}").count() > 0
    )
    assert_same_rows(
        score_documents(table(docs), model), reference_scores(docs[10:], docs, 1 << 20)
    )


@pytest.mark.parametrize("lexicon_size", [0, 2, 1 << 20])
def test_scores_are_independent_of_lexicon_size(table, lexicon_size):
    train_docs = [
        Doc(1, "the red barn of the farm"),
        Doc(2, "the old mill of the town"),
        Doc(3, "of the red hen"),
    ]
    docs = [
        *train_docs,
        Doc(4, "the red mill of the town"),
        Doc(5, "the new barn of old"),
    ]
    scores_df = score_documents(
        table(docs), train_trigram_model(table(train_docs), lexicon_size=lexicon_size)
    )
    assert_same_rows(scores_df, reference_scores(train_docs, docs, 1 << 20))


def test_scores_retained_training_documents_with_skewed_shards(
    table, docs, in_small_parts, monkeypatch
):
    monkeypatch.setattr(trigram_model, "_MERGE_RECORDS", 6000)
    docs = [
        *docs,
        *(
            Doc(1000 + n, " ".join(f"of the w{n * step}" for step in range(200)))
            for n in range(70)
        ),
    ]
    edge_cases = [
        Doc(None, "a b c"),
        Doc(2000, None),
        Doc(2001, ""),
        Doc(2002, "a b"),
        Doc(2002, "a b"),
        Doc(2002, "b a"),
    ]
    train_docs = [*docs[10:], *edge_cases]
    eval_docs = [*docs[:10], *edge_cases]
    model = train_trigram_model(table(train_docs), lexicon_size=300, keep_training=True)
    assert 0 < len(model.training.crowded) < model.shards
    scores_df = score_documents(table(eval_docs), model, with_training=True)
    assert_same_rows(
        scores_df, reference_scores(train_docs, [*eval_docs, *train_docs], 1 << 20)
    )


def test_training_trigrams_are_shuffled_once(spark, table, tmp_path):
    rng, n_docs, length = random.Random(4), 500, 1000
    # Use random words so that almost every trigram is unique.
    docs = [
        Doc(doc_id, " ".join(f"w{rng.randrange(500)}" for _ in range(length)))
        for doc_id in range(n_docs)
    ]
    table(docs).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        measure_shuffle_bytes(spark, lambda: trigram_scores(spark, str(tmp_path)))
        < 13 * n_docs * length
    )


def test_trie_distinguishes_words_beyond_short_id_range():
    rng = np.random.default_rng(1)
    n_common = trie.RARE
    ids = n_common + rng.integers(-10, 30, (6000, 3), dtype=np.int32)
    queries = trie.Trigrams(ids, n_common, np.sort(rng.integers(-(2**63), 2**63, 30)))
    train_trigrams, order, starts = queries.take(np.arange(3000)).distinct()
    assert train_trigrams.ids.tolist() == np.unique(ids[:3000], axis=0).tolist()
    (packed, hashes), counts = train_trigrams.packed(), np.diff(
        starts, append=len(order)
    )
    result = trie.Trie(
        trie.build(packed, counts, np.full(n_common, 3000), DISCOUNT, hashes)
    ).look_up(*queries.packed())
    seen = set(map(tuple, ids[:3000]))
    first_word_counts = Counter(ids[:3000, 0])
    assert (trie.PROBABILITIES[result["trigram"]] > 0).tolist() == [
        tuple(row) in seen for row in ids
    ]
    assert result["rare"][:, 0].tolist() == [
        first_word_counts[word] for word in ids[:, 0] if word >= n_common
    ]


def test_trigram_score_beats_unigram_baseline_on_held_out_text(table):
    rng = random.Random(2)
    phrases = [" ".join(f"w{rng.randrange(300)}" for _ in range(4)) for _ in range(100)]
    docs = [Doc(doc_id, " ".join(rng.choices(phrases, k=30))) for doc_id in range(200)]
    scores_df = score_documents(
        table(docs[150:]), train_trigram_model(table(docs[:150]))
    )
    assert scores_df.filter("score BETWEEN base_score / 2 AND 0").count() == 50


def test_empty_input(table):
    model = train_trigram_model(table([]))
    assert score_documents(table([]), model).isEmpty()
    assert to_multiset(score_documents(table([Doc(1, "a b")]), model), "*") == {
        (1, 3, 0, 0.0, 0.0): 1
    }


def test_with_training_allows_empty_training_set_but_requires_keep_training(table):
    model = train_trigram_model(table([]), keep_training=True)
    assert to_multiset(
        score_documents(table([Doc(1, "a b")]), model, with_training=True), "*"
    ) == {(1, 3, 0, 0.0, 0.0): 1}
    with pytest.raises(ValueError, match="keep_training"):
        score_documents(table([]), replace(model, training=None), with_training=True)


def test_rejects_oversized_lexicon(table):
    with pytest.raises(ValueError, match="lexicon_size"):
        train_trigram_model(table([]), lexicon_size=1 << 21)


def test_sample_corpus_matches_duckdb_and_reference(spark, sample):
    docs = read_sample_docs(sample)
    connection = duckdb.connect()
    held_out = [zlib.crc32(str(doc.doc_id).encode()) % 5 == 1 for doc in docs]
    connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
    connection.register(
        "folds",
        pa.table({"doc_id": [doc.doc_id for doc in docs], "held_out": held_out}),
    )
    scores_df = trigram_scores(spark, sample)
    assert_same_rows(
        scores_df.drop("score"), connection.execute(UNIGRAM_SCORES_SQL).fetchall()
    )
    train_docs = [doc for doc, is_held_out in zip(docs, held_out) if not is_held_out]
    assert_same_rows(
        scores_df.drop("held_out", "train_tokens"),
        reference_scores(train_docs, docs, 1 << 20),
    )
