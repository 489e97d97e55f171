"""Small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

# Column names that the operators use internally. Every test table includes them to expose name collisions.
CLASHING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "content",
        "words",
        "lines",
        "size",
        "count",
        "site",
        "block",
        "unit",
        "copies",
        "figures",
    ),
    *("log_ratios", "language", "Kept", "odd name.with`marks"),
)

_ASCII_LOWERCASE = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE if lower else {})
    )


def generate_text(rng: random.Random, n_words: int, stem: str = "w") -> str:
    """Generate text with a long-tailed word distribution and random line breaks."""
    return "".join(
        f"{stem}{int(2000 ** rng.random())}" + rng.choice("         \n")
        for _ in range(n_words)
    ).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.getrandbits(30)}"
    return " ".join(tokens)


def make_edge_case_docs() -> list[Doc]:
    """Build a corpus with nulls in every column, empty and very long texts, and duplicate rows, ids, texts and spans."""
    rng = random.Random(7)
    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    texts = [
        *(
            None,
            "",
            " \t\n\x0b\x0c\r ",
            "one",
            "One",
            "ÉCOLE école",
            "a b c d",
            "a b c d e",
            "A  b\tc\nd\re",
        ),
        *(
            "no break here \x1c\x85  ",
            "🌾" * 70,
            "🌾" * 30 + "🌽" * 40,
            "x" * 3000,
            "x" * 49,
            "x" * 50,
        ),
        *(
            "ab " * 500,
            "it's  <|endoftext|> we'll\n\n  go \x00 ",
            "same\nsame\n\n\nsame \nsame\r\n#*$%&|<>",
            "nul\x00",
        ),
        generate_text(rng, 40_000),
        *[base_text] * 4,
        *(apply_random_edits(rng, base_text, rng.randrange(1, 7)) for _ in range(25)),
        *(
            f"Menu\n{generate_text(rng, 30)} {passage} {generate_text(rng, 20)}\n  Footer "
            for _ in range(15)
        ),
        *(generate_text(rng, rng.randrange(1, 400)) for _ in range(60)),
    ]
    rng.shuffle(texts)
    docs = [
        Doc(
            3 * i - 40,
            text,
            rng.choice(["en", "en", "fr", None]),
            rng.choice(["web", "web", "Z", "é", "", None]),
        )
        for i, text in enumerate(texts)
    ]
    edge_id_docs = [
        Doc(None, base_text),
        Doc(None, generate_text(rng, 50)),
        Doc(None, None, None, None),
        Doc(2**63 - 1, passage),
    ]
    duplicate_id_docs = [
        docs[5]._replace(text=generate_text(rng, 80)),
        docs[6]._replace(text=passage),
    ]
    return [
        *docs,
        *edge_id_docs,
        *edge_id_docs[:2],
        *duplicate_id_docs,
        *docs[:8],
        *docs[:2],
    ]


def read_sample_docs(sample_dir: str) -> list[Doc]:
    return [
        Doc(**row)
        for row in pq.read_table(
            f"{sample_dir}/documents.parquet", columns=list(Doc._fields)
        ).to_pylist()
    ]


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each tuple of values in the given columns."""
    return Counter(
        zip(*(column.to_pylist() for column in df.select(*columns).toArrow().columns))
    )
