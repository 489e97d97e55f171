import re
from collections import Counter, defaultdict

import pytest

from grainbook.llm.mixing import MixConfig, mix, plan_mix
from grainbook.llm.queries import source_mix
from tests.llm.corpora import Doc, to_multiset, read_sample_docs, words
from tests.support.compare import get_physical_plan


def reference_targets(docs: list[Doc], weights: dict | None = None) -> dict:
    sizes = defaultdict(int)
    for doc in docs:
        sizes[doc.source] += len(words(doc.text))
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = weights or {
        name: (3, 1, 2)[i % 3] for i, name in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        uncapped_weight = sum(
            weight for name, weight in weights.items() if name not in capped
        )
        size_per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / (
            uncapped_weight or 1
        )
        shares = {
            name: size_per_weight * weights.get(name, 0)
            for name in sizes
            if name not in capped
        }
        newly_capped = {
            name: 2 * sizes[name]
            for name, share in shares.items()
            if share > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(plan_df, docs: list[Doc], targets: dict) -> None:
    rows = plan_df.collect()
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(
        (d.doc_id, len(words(d.text))) for d in docs
    )
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        assert all(
            (
                abs(row.copies - target / row.source_size) < 1
                if row.size
                else row.copies == 0
            )
            for row in source_rows
        )


def test_edge_case_documents_meet_targets(table, docs, any_scale):
    docs = [
        *docs,
        Doc(1000, None, source="nothing"),
        *[Doc(1001, "one row over and over", source="same")] * 300,
    ]
    assert_meets_targets(plan_mix(table(docs)), docs, reference_targets(docs))


def test_named_weights_with_unreachable_total(table, docs):
    weights = {"Z": 1, None: 5}
    assert_meets_targets(
        plan_mix(table(docs), MixConfig(weights)),
        docs,
        reference_targets(docs, weights),
    )


def test_sampling_depends_on_seed_but_not_file_layout(table, docs):
    def sampled_copies(df, seed: int) -> Counter:
        return to_multiset(
            plan_mix(df, MixConfig(seed=seed)), "doc_id", "size", "copies"
        )

    assert (
        sampled_copies(table(docs[::-1], files=4), 0)
        == sampled_copies(table(docs, files=1), 0)
        != sampled_copies(table(docs), 1)
    )


def test_sampling_probability_is_independent_of_document_length(table, in_small_parts):
    docs = [Doc(n, "w " * (1, 4, 30)[n % 3], source=f"s{n // 12}") for n in range(6000)]
    copies = to_multiset(
        plan_mix(table(docs), MixConfig(weights=[1], total=0.3)), "size", "copies"
    )
    assert [copies[size, 1] / 2000 for size in (1, 4, 30)] == pytest.approx(
        [0.3] * 3, abs=0.035
    )


def test_mix_replicates_rows_according_to_plan(table, docs):
    docs_df, expected = table(docs), Counter()
    for row in plan_mix(docs_df).collect():
        expected[row.doc_id, row.source, "copies"] += row.copies
    mixed_df = mix(docs_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert to_multiset(mixed_df, "doc_id", "source", "copies") == expected


def test_empty_input(table):
    assert mix(table([])).isEmpty()


def test_sample_corpus_meets_targets_without_python_udfs(spark, sample):
    plan_df = source_mix(spark, sample)
    docs = read_sample_docs(sample)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(plan_df))
    assert plan_df.where("taken != size * copies").isEmpty()
    assert_meets_targets(plan_df, docs, reference_targets(docs))
