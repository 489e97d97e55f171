import base64
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from grainbook.llm.arrays import POSITION_BITS, ngram_hashes
from grainbook.llm.winnowing import (
    WinnowingConfig,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.corpora import to_multiset

_TEXTS = st.text("ab🌾", max_size=80)


def reference_fingerprints(text: str, config: WinnowingConfig) -> list[tuple[int, int]]:
    """Compute fingerprints by brute force, hashing each n-gram separately and scanning every window."""
    length = min(config.gram, len(text))
    grams = [
        text[start : start + length] for start in range(len(text) - length + 1) if text
    ]
    hashes = [
        int(ngram_hashes(np.array([*map(ord, gram)]), length)[0]) >> POSITION_BITS
        for gram in grams
    ]
    width = min(config.window, len(hashes))
    windows = (
        range(start, start + width)
        for start in range(len(hashes) - width + 1)
        if hashes
    )
    selected = {min(window, key=lambda pos: (hashes[pos], -pos)) for window in windows}
    return [(hashes[pos], pos) for pos in sorted(selected)]


@given(_TEXTS, st.integers(1, 9), st.integers(1, 12))
def test_selects_rightmost_minimum_hash_per_window(text, gram_size, window_size):
    config = WinnowingConfig(gram_size, window_size)
    assert list(zip(*config.select(text))) == reference_fingerprints(text, config)


@given(st.text(min_size=64, max_size=64), _TEXTS, _TEXTS, _TEXTS, _TEXTS)
def test_shared_passage_at_guarantee_threshold_matches_at_same_offset(
    passage, prefix_a, suffix_a, prefix_b, suffix_b
):
    def passage_fingerprints(prefix: str, suffix: str) -> set:
        selected = zip(*WinnowingConfig().select(prefix + passage + suffix))
        return {
            (hash_value, pos - len(prefix))
            for hash_value, pos in selected
            if 0 <= pos - len(prefix) <= 64 - 16
        }

    assert passage_fingerprints(prefix_a, suffix_a) & passage_fingerprints(
        prefix_b, suffix_b
    )


def test_fingerprints_edge_case_documents(table, docs):
    rows = with_fingerprints(
        table(docs).withColumn("text_fingerprint", F.lit(0))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        doc[:2] for doc in docs
    )
    for row in rows:
        hashes, positions, encoded = row.text_fingerprint
        assert [hashes, positions] == [
            array.tolist() for array in WinnowingConfig().select(row.text or "")
        ]
        assert np.frombuffer(base64.b64decode(encoded), ">i8,>i4").tolist() == list(
            zip(hashes, positions)
        )


def test_fingerprint_similarity(spark):
    text = " ".join(map(str, range(1000, 3000)))
    pairs = [
        (1, text, text),
        (2, text, text[:5000]),
        (3, text, "other"),
        (4, None, ""),
        (5, "", "a"),
    ]
    pairs_df = with_fingerprints(
        spark.createDataFrame(pairs, "pair int, a string, b string"), "a", "b"
    )
    similarity = F.round(
        fingerprint_similarity(F.col("a_fingerprint"), F.col("b_fingerprint")), 1
    )
    assert set(to_multiset(pairs_df, "pair", similarity)) == {
        (1, 1.0),
        (2, 0.5),
        (3, 0.0),
        (4, 1.0),
        (5, 0.0),
    }


def test_empty_input(table):
    assert with_fingerprints(table([])).select("text_fingerprint").collect() == []
