import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from grainbook.llm.__main__ import main
from grainbook.sources.scratch import materialize
from tests.llm.corpora import Doc, to_multiset, apply_random_edits, generate_text


@pytest.fixture
def labelled(tmp_path) -> str:
    """Return a source directory whose labels mark document IDs below 100 as trusted."""
    pq.write_table(
        pa.table({"doc_id": [*range(100), None], "quality": [1] * 101}),
        tmp_path / "labels.parquet",
    )
    return str(tmp_path)


def test_each_stage_produces_expected_output_on_synthetic_corpus(spark, labelled):
    rng = random.Random(9)
    clean = [
        Doc(n, f"Sign in\n{generate_text(rng, 200)}", source="ab"[n % 2])
        for n in range(300)
    ]
    duplicates = [
        clean[n]._replace(
            doc_id=n + 1000, text=apply_random_edits(rng, clean[n].text, n % 2)
        )
        for n in range(90, 110)
    ]
    # Synthetic junk built from words that never appear in the trusted documents.
    junk = [
        Doc(n, generate_text(rng, 200, stem="$$"), source="a")
        for n in range(2000, 2020)
    ]
    arrow_table = pa.Table.from_pylist(
        [
            doc._asdict() | {"n_chars": len(doc.text)}
            for doc in clean + duplicates + junk
        ]
    )
    pq.write_table(arrow_table, f"{labelled}/documents.parquet")

    stage_dfs = [spark.read.parquet(f"{labelled}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], labelled)))
    docs_df, filtered_df, stripped_df, deduplicated_df, mixed_df, packed_df = stage_dfs
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    assert set(to_multiset(filtered_df, "doc_id")) == {
        (doc.doc_id,) for doc in clean + duplicates
    }
    assert to_multiset(
        stripped_df.selectExpr("contains(text, 'Sign in') OR n_chars != length(text)"),
        "*",
    ) == {(False,): 320}
    assert to_multiset(deduplicated_df, "doc_id") == Counter(zip(range(300)))
    assert to_multiset(mixed_df, "source") == {("a",): 300, ("b",): 150}
    assert to_multiset(packed_df.filter("start = 0"), "doc_id") == to_multiset(
        mixed_df, "doc_id"
    )
    assert to_multiset(
        corpus_pipeline.run(spark, labelled).filter("start = 0"), "doc_id"
    ) == to_multiset(mixed_df, "doc_id")


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, table, docs, labelled, stage
):
    docs_df = table(docs)
    result_df = materialize(stage(spark, docs_df, labelled))
    assert result_df.count() > len(docs) / 2
    assert stage is corpus_pipeline.pack or result_df.dtypes == docs_df.dtypes
    assert materialize(stage(spark, table([]), labelled)).isEmpty()


def test_cli_writes_report(spark, sample, target):
    main(["document_fingerprints", sample, "--output", target])
    assert (
        pq.read_table(target).num_rows
        == pq.read_table(f"{sample}/documents.parquet").num_rows
    )
