import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from grainbook.llm import arrays, kneser_ney
from grainbook.llm.batches import hash_words
from grainbook.llm.corpus import content, read_documents, read_labels
from grainbook.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    MAX_LOOP_PERIOD,
    log_perplexities,
    train_kneser_ney,
)
from grainbook.llm.perplexity_filter import (
    filter_by_perplexity,
    classify_by_perplexity,
    train_on_trusted,
)
from tests.llm.corpora import Doc, to_multiset, apply_random_edits, generate_text, words
from tests.support.meters import measure_shuffle_bytes


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the textbook Kneser-Ney recursion."""

    def __init__(self, docs: list[Doc], order: int):
        self.order, self.own, self.backoff = order, {}, {}
        counts = Counter(gram for doc in docs for gram in self.grams(doc))
        for _ in range(order):
            discounts, totals, discount_mass = (
                self.discounts(counts),
                defaultdict(int),
                defaultdict(float),
            )
            for gram, count in counts.items():
                totals[gram[:-1]] += count
                discount_mass[gram[:-1]] += discounts[min(count, 3) - 1]
            self.own |= {
                gram: (n - discounts[min(n, 3) - 1]) / totals[gram[:-1]]
                for gram, n in counts.items()
            }
            self.backoff |= {
                context: discount_mass[context] / totals[context] for context in totals
            }
            self.vocabulary, counts = [gram[-1] for gram in counts], Counter(
                gram[1:] for gram in counts
            )

    @staticmethod
    def discounts(counts: Counter) -> list[float]:
        n = Counter(counts.values())
        ratio = n[1] / max(n[1] + 2 * n[2], 1)
        estimates = [
            k - (k + 1) * ratio * n[k + 1] / n[k] if n[k] else 0 for k in (1, 2, 3)
        ]
        return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS

    def grams(self, doc: Doc) -> list[tuple]:
        tokens = [" start"] * (self.order - 1) + words(doc.text, lower=True) + [" end"]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def probability(self, gram: tuple) -> float:
        if not gram:
            return 1 / (len(self.vocabulary) + 1)
        return self.own.get(gram, 0) + self.backoff.get(
            gram[:-1], 1
        ) * self.probability(gram[1:])

    def perplexity(self, doc: Doc) -> float:
        log_probs = [math.log(self.probability(gram)) for gram in self.grams(doc)]
        return math.exp(-sum(log_probs) / len(log_probs))

    def looped(self, doc: Doc) -> float:
        grams = self.grams(doc)
        return sum(
            gram in grams[max(i - MAX_LOOP_PERIOD, 0) : i]
            for i, gram in enumerate(grams)
        ) / len(grams)


def assert_perplexities_match_reference(
    table, train_docs: list[Doc], docs: list[Doc], order: int
) -> None:
    reference = ReferenceKneserNey(train_docs, order)
    context = reference.grams(max(train_docs, key=lambda doc: len(doc.text or "")))[-1][
        :-1
    ]
    assert sum(
        reference.probability((*context, word))
        for word in [*reference.vocabulary, "unseen"]
    ) == pytest.approx(1)
    classified = classify_by_perplexity(
        table(docs), train_kneser_ney(table(train_docs), order=order)
    ).collect()
    expected = sorted((str(doc.doc_id), reference.perplexity(doc)) for doc in docs)
    actual = sorted((str(row.doc_id), row.perplexity) for row in classified)
    assert actual == [
        (doc_id, pytest.approx(perplexity, rel=1e-5)) for doc_id, perplexity in expected
    ]
    assert all(row.kept is not None for row in classified)
    assert {(row.doc_id, row.looped) for row in classified} == {
        (doc.doc_id, reference.looped(doc)) for doc in docs
    }


def test_edge_case_documents_match_reference(table, docs, any_scale):
    assert_perplexities_match_reference(table, docs[::2], docs, 3)


@pytest.mark.parametrize("order", [1, 5])
def test_non_default_orders_with_fallback_discounts(table, order):
    docs = [Doc(1, "a b a b c"), Doc(2, None), Doc(3, "A b c d e f g"), Doc(4, "b")]
    assert_perplexities_match_reference(table, docs[:2], docs, order)


def test_word_hashes_are_consistent_and_do_not_collide(docs):
    # Synthetic words that differ only in length, in a single byte, or in chunk order.
    similar = [
        " ".join(
            "a" * n + suffix
            for n in range(26)
            for suffix in ("", "\0", "Z", "z", "[", "{", "@", "`")
        )
    ]
    texts = (
        [doc.text or "" for doc in docs]
        + similar
        + ["aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa", ""]
    )
    hashes, counts = hash_words(pa.array(texts))
    tokens = [word for text in texts for word in words(text, lower=True)]
    assert list(counts) == [len(words(text)) for text in texts]
    assert (
        len(set(zip(tokens, hashes, strict=True)))
        == len(set(tokens))
        == len(set(hashes))
    )


def test_perplexity_is_independent_of_wave_count(
    table, docs, in_small_parts, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "WAVE_BYTES", 1000)
    monkeypatch.setattr(kneser_ney, "MAX_WAVES", 3)
    assert_perplexities_match_reference(table, docs[::2], docs, 3)


def test_trains_on_all_trusted_documents(spark, table):
    rng = random.Random(2)
    docs = [
        Doc(doc_id, f"own{doc_id} {generate_text(rng, 5)}") for doc_id in range(3600)
    ]
    labels_df = spark.range(3550).selectExpr(
        "id AS doc_id", "CAST(id < 3500 AS int) AS quality"
    )
    model = train_on_trusted(table(docs), labels_df)
    reference = ReferenceKneserNey(docs[:3500], 3)
    assert model.texts.count() == 3500
    actual = dict(
        list(
            to_multiset(
                classify_by_perplexity(table(docs), model), "doc_id", "perplexity"
            )
        )
    )
    assert actual == pytest.approx(
        {doc.doc_id: reference.perplexity(doc) for doc in docs}, rel=1e-5
    )


def test_scoring_does_not_reshuffle_training_ngrams(spark, table):
    rng = random.Random(9)
    # Use random words so that almost every n-gram is unique.
    docs = [Doc(doc_id, rng.randbytes(6000).hex(" ", 3)) for doc_id in range(30)]
    docs_df, scores = table(docs), []
    model = train_kneser_ney(docs_df)
    reference = ReferenceKneserNey(docs, 3)
    single_doc_bytes = measure_shuffle_bytes(
        spark, lambda: log_perplexities(table(docs[:1]), model)
    )
    all_docs_bytes = measure_shuffle_bytes(
        spark, lambda: scores.extend(log_perplexities(docs_df, model).collect())
    )
    expected = {doc.doc_id: reference.perplexity(doc) for doc in docs}
    assert {row.doc_id: 10**row.log_perplexity for row in scores} == pytest.approx(
        expected, rel=1e-5
    )
    assert all_docs_bytes < 1.1 * single_doc_bytes


def test_model_is_read_in_few_partitions_without_retokenizing(
    spark, table, in_small_parts, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "WAVE_BYTES", 30_000)
    rng = random.Random(3)
    docs = [Doc(doc_id, generate_text(rng, 200)) for doc_id in range(100)]
    model = train_kneser_ney(table(docs))
    reference = ReferenceKneserNey(docs, 3)
    monkeypatch.setattr(
        kneser_ney,
        "hash_words",
        lambda texts: pytest.fail("A training text was split again."),
    )
    entries = kneser_ney._iter_model_entries(
        3, kneser_ney._Wave(0, 1, 1), model.weights.toArrow().to_batches()
    )
    keys = [key for batch_keys, _, _ in entries for key in batch_keys]
    assert (
        len(keys) == len(set(keys)) == len({*reference.own, *reference.backoff} - {()})
    )
    assert model.weights.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


def test_invalid_utf8_is_scored_as_replacement_characters(spark, table):
    # Synthetic texts with deliberately corrupted bytes, mixed with valid texts that share their IDs.
    raw_rows = [
        (1, b"a \xff b"),
        (1, b"a b"),
        (None, b"\xfe b a"),
        (None, b"b"),
        (2, b"a \xff"),
        (3, b"b b a"),
    ]
    train_docs = [Doc(0, "a \ufffd b a b")]
    docs_df = spark.createDataFrame(raw_rows, "doc_id long, text binary").selectExpr(
        "doc_id", "CAST(text AS string)"
    )
    scores = log_perplexities(docs_df, train_kneser_ney(table(train_docs))).collect()
    reference = ReferenceKneserNey(train_docs, 3)
    docs = [Doc(doc_id, text.decode(errors="replace")) for doc_id, text in raw_rows]
    expected = sorted((str(doc.doc_id), reference.perplexity(doc)) for doc in docs)
    actual = sorted((str(row.doc_id), 10**row.log_perplexity) for row in scores)
    assert actual == [
        (doc_id, pytest.approx(perplexity, rel=1e-5)) for doc_id, perplexity in expected
    ]


@pytest.mark.parametrize(
    "values", [[], [7, 5, 1 << 63, 5, 6, 0], [3 << 62, 1 << 62, 3 << 62, 1 << 62]]
)
def test_hash_sort_is_stable_regardless_of_which_bits_differ(values):
    hashes, order = arrays.sort_with_indices(np.array(values, np.uint64))
    assert hashes.tolist() == sorted(values)
    assert order.tolist() == sorted(range(len(values)), key=values.__getitem__)


def test_quantile_threshold_is_computed_per_language(table):
    rng = random.Random(4)
    in_domain = [Doc(doc_id, generate_text(rng, 200)) for doc_id in range(400)]
    other_language = [
        Doc(doc_id, generate_text(rng, 200, stem="v"), lang=None)
        for doc_id in range(400, 450)
    ]
    # Heavily duplicated synthetic junk must not shift the quantile.
    junk = [Doc(doc_id, other_language[0].text) for doc_id in range(450, 1000)]
    docs_df = table(in_domain + other_language + junk)
    model = train_kneser_ney(table(in_domain[:200]))
    filtered_df = filter_by_perplexity(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(filtered_df, "doc_id") == Counter(zip(range(450)))
    strict_df = filter_by_perplexity(docs_df, model, quantile=0.5, tolerance=1).filter(
        "doc_id BETWEEN 200 AND 399"
    )
    assert 100 <= strict_df.count() <= 105


def test_near_duplicates_of_trusted_text_do_not_skew_threshold(table):
    rng = random.Random(6)
    clean = [Doc(doc_id, generate_text(rng, 200)) for doc_id in range(200)]
    near_duplicates = [
        Doc(doc_id, apply_random_edits(rng, clean[0].text, 2))
        for doc_id in range(200, 1000)
    ]
    assert (
        filter_by_perplexity(
            table(clean + near_duplicates), train_kneser_ney(table(clean[:100]))
        ).count()
        == 1000
    )


def test_drops_repetitive_documents_despite_low_perplexity(table):
    rng = random.Random(8)
    clean = [Doc(doc_id, generate_text(rng, 200)) for doc_id in range(100)]
    mildly_repetitive = Doc(100, f"{generate_text(rng, 200)} {'w1 ' * 20}")
    # Synthetic junk built from the most frequent words in the trusted texts.
    junk = [
        Doc(101, "w1 " * 200),
        Doc(102, "w1 w2 w3 " * 60),
        Doc(103, "w1 " * 9 + "w2 " * 9 + "w3 " * 9),
    ]
    classified = classify_by_perplexity(
        table([*clean, mildly_repetitive, *junk]), train_kneser_ney(table(clean[:50]))
    ).collect()
    assert all(row.perplexity <= row.max_perplexity for row in classified)
    assert {row.doc_id for row in classified if not row.kept} == {101, 102, 103}


def test_empty_input(table, docs):
    model = train_kneser_ney(table([]))
    assert classify_by_perplexity(table([]), model).isEmpty()
    assert filter_by_perplexity(table(docs), model).count() == sum(
        bool(words(doc.text)) for doc in docs
    )


def test_accuracy_on_held_out_labels(spark, data_dir):
    docs_df, labels_df = (
        read(spark, str(data_dir / "sf0.1")) for read in (read_documents, read_labels)
    )
    model = train_on_trusted(docs_df, labels_df, max_documents=1000)
    held_out_df = (
        docs_df.select("doc_id", content())
        .join(model.texts, "content", "left_anti")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = to_multiset(
        classify_by_perplexity(docs_df, model).join(held_out_df, "doc_id"),
        "quality",
        "kept",
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]
