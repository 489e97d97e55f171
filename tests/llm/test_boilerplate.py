import re
from collections import Counter

import duckdb

from grainbook.llm.boilerplate import BoilerplateRule, host_of, remove_boilerplate
from grainbook.llm.duckdb_sql import BOILERPLATE_REMOVAL_SQL
from grainbook.llm.queries import boilerplate_removal
from tests.llm.corpora import Doc, to_multiset
from tests.support.compare import assert_same_rows, get_physical_plan


def reference_removal(docs: list[Doc], rule: BoilerplateRule) -> Counter:
    def trim(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r")

    pages_per_site = Counter(doc.source for doc in docs)
    doc_frequencies = Counter(
        (doc.source, line)
        for doc in docs
        for line in set(map(trim, (doc.text or "").split("\n")))
    )
    boilerplate = {
        (site, line)
        for (site, line), count in doc_frequencies.items()
        if line
        and count >= rule.min_pages
        and count / pages_per_site[site] > rule.max_ratio
    }
    results = Counter()
    for doc in docs:
        lines = [] if doc.text is None else doc.text.split("\n")
        content_lines = [
            line for line in lines if (doc.source, trim(line)) not in boilerplate
        ]
        results[
            doc.doc_id,
            "\n".join(content_lines) if lines else None,
            len(lines),
            len(lines) - len(content_lines),
        ] += 1
    return results


def test_edge_case_documents_match_reference(table, docs, any_scale):
    rule = BoilerplateRule(max_ratio=0.08)
    actual = to_multiset(
        remove_boilerplate(table(docs), rule=rule, counts=True),
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
    )
    assert actual == reference_removal(docs, rule)
    assert any(n_dropped for *_, n_dropped in actual)


def test_max_ratio_applies_per_site_and_keeps_lines_at_threshold(table):
    def make_site_pages(host: str, n_menu_pages: int) -> list[Doc]:
        texts = [
            f"menu\nown {page}\n menu\r" if page < n_menu_pages else f"own {page}"
            for page in range(8)
        ]
        return [
            Doc(page, text, source=f"https://{host}/{page}")
            for page, text in enumerate(texts)
        ]

    pages = [
        *make_site_pages("A.example", 3),
        *make_site_pages("a.example", 6),
        *make_site_pages("b.example", 4),
        Doc(9, "menu", source="no url"),
    ]
    cleaned = remove_boilerplate(
        table(pages), host_of("source"), BoilerplateRule(max_ratio=0.5), counts=True
    )
    expected = {
        ("a.example", 2): 9,
        ("a.example", 0): 7,
        ("b.example", 0): 8,
        (None, 0): 1,
    }
    assert to_multiset(cleaned, host_of("source"), "n_dropped") == expected


def test_preserves_other_columns(table, docs):
    df = table(docs)
    cleaned = remove_boilerplate(df)
    assert cleaned.dtypes == df.dtypes
    assert cleaned.drop("text").exceptAll(df.drop("text")).isEmpty()


def test_long_boilerplate_only_pages_become_empty(table):
    text = "\n".join(map(str, range(30_000)))
    assert to_multiset(
        remove_boilerplate(table([Doc(page, text) for page in range(3)])), "text"
    ) == {("",): 3}


def test_handles_empty_table(table):
    assert remove_boilerplate(table([])).isEmpty()


def test_sample_corpus_matches_duckdb(spark, sample):
    connection = duckdb.connect()
    cleaned = boilerplate_removal(spark, sample)
    connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(cleaned))
    assert_same_rows(cleaned, connection.execute(BOILERPLATE_REMOVAL_SQL).fetchall())
