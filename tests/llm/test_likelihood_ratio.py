import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from grainbook.llm import corpus
from grainbook.llm.corpus import read_labels, trusted, sample_trusted_documents
from grainbook.llm.likelihood_ratio import fit_log_ratios, classify_by_likelihood_ratio
from grainbook.llm.queries import likelihood_ratio_quality
from tests.llm.corpora import Doc, to_multiset, generate_text, read_sample_docs, words
from tests.support.compare import get_physical_plan
from tests.support.meters import measure_shuffle_bytes

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_figures(doc: Doc) -> tuple:
    text, tokens = doc.text or "", words(doc.text)
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        tokens
    ) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    return (
        doc.doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_edge_case_document_metrics_match_reference(table, docs):
    df = table(docs)
    classified = classify_by_likelihood_ratio(df, fit_log_ratios(df, table(docs[:40])))
    assert to_multiset(classified, *METRIC_COLUMNS) == Counter(map(plain_figures, docs))
    assert classified.where("kept IS NULL OR kept AND base_failed").isEmpty()
    assert to_multiset(classified, "row", "words", "log_ratios") == {
        ("row", "words", "log_ratios"): len(docs)
    }
    assert "Kept" not in classified.columns


def test_log_ratio_is_mean_over_unigrams_and_bigrams(table):
    raw_docs = [Doc(1, "a b a"), Doc(2, "c c")]
    buckets = 1 << 12
    log_ratios = fit_log_ratios(table(raw_docs), table(raw_docs[:1]), buckets=buckets)

    def compute_log_ratio(raw_count: int, trusted_count: int) -> float:
        raw_prob = (raw_count + 1) / (8 + buckets)
        return math.log((trusted_count + buckets * raw_prob) / (5 + buckets) / raw_prob)

    actual = dict(
        list(
            to_multiset(
                classify_by_likelihood_ratio(table(raw_docs), log_ratios),
                "doc_id",
                "log_ratio",
            )
        )
    )
    assert actual == pytest.approx(
        {
            1: (2 * compute_log_ratio(2, 2) + 3 * compute_log_ratio(1, 1)) / 5,
            2: (2 * compute_log_ratio(2, 0) + compute_log_ratio(1, 0)) / 3,
        }
    )


def test_rejects_only_out_of_distribution_text(table):
    rng = random.Random(1)
    clean_docs = [Doc(doc_id, generate_text(rng, 300)) for doc_id in range(900)]
    # Synthetic junk: the same word distribution, but with a punctuation prefix on every word.
    junk_docs = [
        Doc(doc_id, generate_text(rng, 300, stem="!!")) for doc_id in range(900, 1000)
    ]
    classified = classify_by_likelihood_ratio(
        table(clean_docs + junk_docs),
        fit_log_ratios(table(clean_docs + junk_docs), table(clean_docs[:450])),
    )
    assert to_multiset(classified, F.col("doc_id") < 900, "kept") == {
        (True, True): 900,
        (False, False): 100,
    }


def fit_thresholds(
    table, n_words: int, sample_sizes: tuple[int, int], buckets: int
) -> list[float]:
    rng = random.Random(3)
    clean_docs = [
        Doc(doc_id, " ".join(rng.choices("abcd", k=n_words)))
        for doc_id in range(max(sample_sizes))
    ]
    raw_df = table(
        clean_docs
        + [Doc(doc_id, generate_text(rng, n_words)) for doc_id in range(100, 120)]
    )
    return [
        fit_log_ratios(raw_df, table(clean_docs[:size]), buckets=buckets)
        .first()
        .min_log_ratio
        for size in sample_sizes
    ]


def test_threshold_is_stable_when_trusted_ngrams_exceed_bucket_count(table):
    below, above = fit_thresholds(table, 50, (41, 42), buckets=4096)
    assert below > -0.2 and above == pytest.approx(below, abs=0.02)


def test_threshold_is_stable_across_adjacent_trusted_sample_sizes(table):
    below, above = fit_thresholds(table, 50, (18, 19), buckets=4096)
    assert above > -0.2 and below == pytest.approx(above, abs=0.02)


def reference_threshold(
    spark, raw_docs: list[Doc], trusted_docs: list[Doc], buckets: int
) -> float:
    def extract_ngrams(text: str | None) -> list[tuple]:
        tokens = words(text)
        return [*((token, None) for token in tokens), *zip(tokens, tokens[1:])]

    ngrams_df = spark.createDataFrame(
        list({ngram for doc in raw_docs for ngram in extract_ngrams(doc.text)}),
        "a string, b string",
    )
    bucket_expr = f"pmod(if(b IS NULL, xxhash64(a), xxhash64(xxhash64(a), xxhash64(b))), {buckets})"
    bucket_by_ngram = {
        (a, b): bucket
        for a, b, bucket in ngrams_df.selectExpr("a", "b", bucket_expr).collect()
    }
    raw_counts, trusted_counts = (
        Counter(
            bucket_by_ngram[ngram] for doc in docs for ngram in extract_ngrams(doc.text)
        )
        for docs in (raw_docs, trusted_docs)
    )
    held_out_scores = []
    for text, n_copies in Counter(
        doc.text for doc in trusted_docs if len(words(doc.text)) >= 10
    ).items():
        doc_counts = Counter(map(bucket_by_ngram.get, extract_ngrams(text)))
        prior = {
            bucket: buckets * (raw_counts[bucket] + 1) / (raw_counts.total() + buckets)
            for bucket in doc_counts
        }
        held_out_scores.append(
            sum(
                doc_counts[bucket]
                * math.log1p(
                    (trusted_counts[bucket] - n_copies * doc_counts[bucket])
                    / prior[bucket]
                )
                for bucket in doc_counts
            )
            / doc_counts.total()
        )
    trusted_total = trusted_counts.total()
    min_score = min(held_out_scores) * (
        1 - (trusted_total / (trusted_total + buckets)) ** 2
    ) - math.log1p(trusted_total / buckets)
    return -0.3 + max(min_score + 0.3, 0) * (len(held_out_scores) - 1) / (
        len(held_out_scores) + 1
    )


def test_leave_one_out_threshold_excludes_duplicate_texts_regardless_of_id(
    spark, table
):
    rng = random.Random(6)
    trusted_docs = [
        Doc(doc_id, " ".join(rng.choices("abcd", k=50))) for doc_id in range(60)
    ]
    trusted_docs += [Doc(doc_id, "a b c d d e " * 5) for doc_id in (1, 70, 70, None)]
    trusted_docs += [
        trusted_docs[0],
        Doc(71, None),
        Doc(72, ""),
        Doc(73, " "),
        Doc(None, "a"),
    ]
    raw_docs = trusted_docs + [
        Doc(doc_id, generate_text(rng, 50)) for doc_id in range(100, 160)
    ]
    threshold = (
        fit_log_ratios(table(raw_docs), table(trusted_docs), buckets=8192)
        .first()
        .min_log_ratio
    )
    assert threshold > -0.3 and threshold == pytest.approx(
        reference_threshold(spark, raw_docs, trusted_docs, 8192), rel=1e-12
    )


def test_threshold_fitting_does_not_shuffle_unique_trusted_texts(spark, table):
    rng = random.Random(7)
    # Use random hex strings so that shuffle compression can't shrink the texts.
    docs = [Doc(doc_id, rng.randbytes(1500).hex(" ", 100)) for doc_id in range(500)]
    df = table([*docs, *docs[:1] * 100])
    assert (
        measure_shuffle_bytes(spark, lambda: fit_log_ratios(df, df, buckets=256))
        < sum(len(doc.text) for doc in docs) / 4
    )


def test_trains_on_all_trusted_documents(spark, tmp_path):
    ids = spark.range(60_000).withColumnRenamed("id", "doc_id")
    ids.selectExpr("doc_id", "if(doc_id < 55000, 'a', 'b') AS text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    ids.selectExpr("doc_id", "CAST(doc_id < 55000 AS int) AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    buckets = 1 << 18
    actual = (
        likelihood_ratio_quality(spark, str(tmp_path)).where("doc_id = 59999").first()
    )
    assert actual.log_ratio == pytest.approx(math.log(buckets / (buckets + 55_000)))


def test_applies_only_base_rules_without_trusted_documents(table, docs):
    classified = classify_by_likelihood_ratio(
        table(docs), fit_log_ratios(table(docs), table([]))
    )
    assert set(to_multiset(classified, "base_failed", "kept")) == {
        (True, False),
        (False, True),
    }


def test_handles_empty_table(table):
    assert classify_by_likelihood_ratio(
        table([]), fit_log_ratios(table([]), table([]))
    ).isEmpty()


def test_trusted_sample_is_bounded_and_excludes_conflicting_or_null_labels(
    spark, table
):
    label_rows = [
        *((doc_id, 1) for doc_id in range(50)),
        (0, 0),
        (1, 1),
        (50, None),
        (51, 0),
        (None, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    df = table([Doc(doc_id, "a") for doc_id in range(60)])
    assert to_multiset(sample_trusted_documents(df, labels, 100), "doc_id") == Counter(
        (doc_id,) for doc_id in range(1, 50)
    )
    assert sample_trusted_documents(df, labels, 7).count() == 7


def test_label_join_does_not_shuffle_untrusted_texts(spark, table, at_scale):
    rng = random.Random(5)
    # Use random hex strings so that shuffle compression can't shrink the texts.
    df = table([Doc(doc_id, rng.randbytes(1000).hex()) for doc_id in range(1000)])
    trusted_rows = []
    labels = spark.range(1000).selectExpr(
        "id AS doc_id", "CAST(id % 10 = 0 AS int) AS quality"
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: trusted_rows.extend(trusted(df, labels).collect())
    )
    assert sorted(row.doc_id for row in trusted_rows) == list(range(0, 1000, 10))
    assert shuffle_bytes < 2 * sum(len(row.text) for row in trusted_rows)


@pytest.mark.parametrize("kind", ["int", "double"])
def test_returns_exactly_the_trusted_documents_when_prefilter_is_saturated(
    spark, table, at_scale, monkeypatch, kind
):
    monkeypatch.setattr(corpus, "MAX_SIEVE_CELLS", 1)
    label_rows = [
        *((doc_id, 1) for doc_id in range(-50, 50)),
        (0, 0),
        (1, 1),
        (50, None),
        (51, 0),
        (None, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int").withColumn(
        "doc_id", F.col("doc_id").cast(kind)
    )
    df = table([Doc(doc_id, "a") for doc_id in (*range(-99, 99), 7, None)])
    assert to_multiset(trusted(df, labels), "doc_id") == Counter(
        zip((*range(-50, 0), *range(1, 50), 7))
    )
    assert trusted(df, labels.where("quality = 0")).isEmpty()


def test_sample_corpus_metrics_match_reference(spark, sample):
    classified = likelihood_ratio_quality(spark, sample)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(classified))
    assert to_multiset(classified, *METRIC_COLUMNS) == Counter(
        map(plain_figures, read_sample_docs(sample))
    )


def test_accuracy_on_mostly_held_out_labels(spark, data_dir):
    source = str(data_dir / "sf0.1")
    classified = likelihood_ratio_quality(spark, source, max_trusted=1000).where(
        "n_words >= 10"
    )
    confusion_matrix = to_multiset(
        classified.join(read_labels(spark, source), "doc_id"), "quality", "kept"
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_rejects_low_quality_text_in_small_corpus(spark, data_dir):
    source = str(data_dir / "sf0.001")
    classified = likelihood_ratio_quality(spark, source).where("NOT base_failed")
    assert set(
        to_multiset(
            classified.join(read_labels(spark, source), "doc_id"), "quality", "kept"
        )
    ) == {(1, True), (0, False)}


@pytest.mark.parametrize("max_trusted", [3, 20])
def test_keeps_high_quality_text_with_small_trusted_sample(spark, sample, max_trusted):
    classified = likelihood_ratio_quality(spark, sample, max_trusted=max_trusted).where(
        "NOT base_failed"
    )
    confusion_matrix = to_multiset(
        classified.join(read_labels(spark, sample), "doc_id"), "quality", "kept"
    )
    assert confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]
