import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from grainbook.llm import jaccard_join
from grainbook.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
    suffix_overlap_bound,
)
from grainbook.llm.queries import near_duplicate_components
from tests.llm.corpora import (
    Doc,
    to_multiset,
    apply_random_edits,
    generate_text,
    read_sample_docs,
    words,
)


def shingles(doc: Doc, shingle_size: int) -> set[tuple]:
    tokens = words(doc.text, lower=True)
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def reference_groups(
    docs: list[Doc], similarity: SimilarityConfig
) -> set[frozenset[int]]:
    """Return the near-duplicate groups as sets of row indices, using a brute-force comparison of all pairs."""
    shingle_sets = [shingles(doc, similarity.words) for doc in docs]
    groups = [frozenset([i]) for i in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged_group = groups[a] | groups[b]
            for i in merged_group:
                groups[i] = merged_group
    return set(groups)


def reference_result(
    docs: list[Doc], similarity: SimilarityConfig = SimilarityConfig()
) -> Counter:
    result = Counter()
    for group in reference_groups(docs, similarity):
        min_doc_id = min(
            (docs[i].doc_id for i in group if docs[i].doc_id is not None), default=None
        )
        result.update(
            (docs[i].doc_id, len(shingles(docs[i], similarity.words)), min_doc_id)
            for i in group
        )
    return result


@given(
    st.sets(st.integers(0, 200), min_size=1), st.sets(st.integers(0, 200), min_size=1)
)
def test_suffix_bound_never_underestimates_overlap(a, b):
    assert (
        len(a & b)
        <= suffix_overlap_bound(np.array(sorted(a)), np.array(sorted(b)))
        <= min(len(a), len(b))
    )


def test_edge_case_documents_match_reference(table, docs, any_scale):
    assert to_multiset(near_duplicate_groups(table(docs)), "*") == reference_result(
        docs
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(1, 75), SimilarityConfig(2, 50)]
)
def test_small_sets_near_threshold_match_reference(table, similarity):
    rng = random.Random(similarity.words)
    vocabulary = "abcdefghijklmnop"[: 16 // similarity.words**2]
    docs = [
        Doc(doc_id, " ".join(rng.choices(vocabulary, k=rng.randrange(13))))
        for doc_id in range(250)
    ]
    assert to_multiset(
        near_duplicate_groups(table(docs), similarity), "*"
    ) == reference_result(docs, similarity)


def test_pairs_exactly_at_threshold_are_grouped_transitively(table):
    def make_sliding_window_doc(start: int) -> Doc:
        return Doc(start, " ".join(f"w{i}" for i in range(start, start + 11)))

    docs = [make_sliding_window_doc(start) for start in [*range(20), *range(21, 30)]]
    assert to_multiset(near_duplicate_groups(table(docs)), "component_id") == {
        (0,): 20,
        (21,): 9,
    }


def test_large_group_verifies_few_pairs_without_repeats(table, monkeypatch):
    rng = random.Random(5)
    verification_counts = Counter()
    original_verify = jaccard_join._verified

    def verify_spy(pairs, shingle_sets):
        verification_counts.update(to_multiset(pairs, "a", "b"))
        return original_verify(pairs, shingle_sets)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    base_text = generate_text(rng, 300)
    docs = [
        Doc(doc_id, apply_random_edits(rng, base_text, 2)) for doc_id in range(2000)
    ]
    assert to_multiset(near_duplicate_groups(table(docs)), "component_id") == {
        (0,): 2000
    }
    assert len(verification_counts) == verification_counts.total() < 3 * len(docs)


def test_finds_all_similar_distinct_sets_and_one_pair_per_duplicate(table, docs):
    docs, first_id_by_set, expected = (
        [doc._replace(doc_id=i) for i, doc in enumerate(docs)],
        {},
        Counter(),
    )
    for doc in docs:
        shingle_set = frozenset(shingles(doc, 5))
        if (
            shingle_set
            and first_id_by_set.setdefault(shingle_set, doc.doc_id) != doc.doc_id
        ):
            expected[first_id_by_set[shingle_set], doc.doc_id, 1.0] += 1
    pairs = (
        (first_id_by_set[a], first_id_by_set[b], len(a & b) / len(a | b))
        for a, b in combinations(first_id_by_set, 2)
    )
    expected.update(pair for pair in pairs if pair[2] >= 0.75)
    assert to_multiset(find_similar_pairs(table(docs)), "*") == expected


def test_deduplication_keeps_one_row_per_group(table, docs):
    df = table(docs)
    groups = reference_groups(docs, SimilarityConfig())
    deduplicated = drop_near_duplicates(df)
    assert deduplicated.dtypes == df.dtypes and deduplicated.exceptAll(df).isEmpty()
    min_doc_ids = (
        min({docs[i].doc_id for i in group} - {None}, default=None) for group in groups
    )
    assert to_multiset(deduplicated, "doc_id") == Counter(zip(min_doc_ids))


def test_handles_tables_without_shingles(table):
    assert drop_near_duplicates(table([])).isEmpty()
    assert to_multiset(
        near_duplicate_groups(table([Doc(1, None), Doc(2, " ")])), "*"
    ) == {(1, 0, 1): 1, (2, 0, 2): 1}


def test_sample_corpus_matches_reference(spark, sample):
    assert to_multiset(
        near_duplicate_components(spark, sample), "*"
    ) == reference_result(read_sample_docs(sample))
