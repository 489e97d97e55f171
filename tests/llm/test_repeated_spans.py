import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from grainbook.llm import bwt
from grainbook.llm.queries import repeated_span_removal
from grainbook.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpora import Doc, to_multiset, read_sample_docs


def reference_removal(docs: list[Doc], length: int) -> list[tuple]:
    """Return each document's ID, total byte count, removed byte count, removed spans and remaining bytes."""
    texts = [(doc.doc_id, (doc.text or "").encode()) for doc in docs]
    first_doc_by_window = {}
    for doc_id, data in sorted(text for text in texts if text[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[start : start + length], doc_id)
    results = []
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + length]] < doc_id
            ):
                removal_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (doc_id, len(data), len(data) - len(remaining), spans, remaining)
        )
    return results


def assert_removal_matches_reference(docs_df, docs: list[Doc], length: int) -> None:
    cleaned = remove_repeated_spans(docs_df, length=length).collect()
    actual = Counter(
        (*row[:3], tuple(map(tuple, row.spans)), row.kept) for row in cleaned
    )
    assert actual == Counter(reference_removal(docs, length))


@given(
    st.lists(st.text("ab", min_size=1, max_size=40), min_size=1, max_size=5),
    st.integers(1, 20),
)
def test_bwt_merge_yields_sorted_rotations(shards, depth):
    transforms, orders = zip(
        *(
            bwt.transform(np.frombuffer(shard.encode(), np.uint8), depth)
            for shard in shards
        )
    )
    interleave, lcp = bwt.merge(transforms, depth)
    starts = bwt.apply_interleave(interleave, np.concatenate(orders))
    prefixes = [
        (shards[shard] * (depth + 1))[start : start + depth]
        for shard, start in zip(interleave, starts)
    ]
    assert prefixes == sorted(prefixes)
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip(["", *prefixes], prefixes)
    ]


def test_edge_case_documents_match_reference(table, docs, any_scale):
    assert_removal_matches_reference(table(docs), docs, 50)


@pytest.mark.parametrize("length", [2, 11])
def test_repetitive_small_alphabet_texts_match_reference(table, in_small_parts, length):
    rng = random.Random(length)
    docs = [
        Doc(rng.randrange(150), "".join(rng.choices("abé", k=rng.randrange(120))))
        for _ in range(200)
    ]
    assert_removal_matches_reference(table(docs), docs, length)


def test_match_requires_minimum_length_within_one_document(table):
    line = "".join(map(chr, range(48, 108)))
    docs = [
        Doc(1, line[:30]),
        Doc(2, line[30:]),
        Doc(3, line),
        Doc(4, f" {line[:49]} "),
        Doc(5, f"é{line[5:55]} "),
    ]
    actual = to_multiset(
        remove_repeated_spans(table(docs, files=1)).filter("n_removed > 0"),
        "doc_id",
        "text",
    )
    assert actual == {(5, "é "): 1}


def test_empty_input_and_empty_texts(table):
    assert remove_repeated_spans(table([])).isEmpty()
    assert_removal_matches_reference(
        table([Doc(1, None), Doc(2, "")]), [Doc(1, None), Doc(2, "")], 50
    )


def test_sample_corpus_matches_reference(spark, sample):
    expected = Counter(
        (*fields, len(spans), hashlib.sha256(remaining).hexdigest())
        for *fields, spans, remaining in reference_removal(read_sample_docs(sample), 50)
    )
    assert to_multiset(repeated_span_removal(spark, sample), "*") == expected
