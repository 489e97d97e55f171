from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame

from grainbook.llm import (
    blocks,
    kneser_ney,
    mixing,
    repeated_spans,
    tokens,
    trigram_model,
)
from tests.llm.corpora import CLASHING_COLUMN_NAMES, Doc, make_edge_case_docs

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")


@pytest.fixture
def table(spark, tmp_path_factory) -> Callable[..., DataFrame]:
    """A factory for multi-file Parquet tables of documents, with extra columns that collide with internal names."""

    def create_table(docs: Sequence[Doc], files: int = 3) -> DataFrame:
        table_dir = tmp_path_factory.mktemp("documents")
        for file_index in range(files):
            file_docs = docs[file_index::files]
            arrow_table = pa.Table.from_pylist(
                [doc._asdict() for doc in file_docs], _SCHEMA
            )
            arrow_table = arrow_table.append_column(
                "n_chars",
                pa.array(
                    [len(doc.text or "") or None for doc in file_docs], pa.int64()
                ),
            )
            for name in CLASHING_COLUMN_NAMES:
                arrow_table = arrow_table.append_column(
                    name, pa.array([name] * len(file_docs), pa.string())
                )
            pq.write_table(arrow_table, table_dir / f"{file_index}.parquet")
        return spark.read.parquet(str(table_dir))

    return create_table


@pytest.fixture(scope="session")
def docs() -> list[Doc]:
    return make_edge_case_docs()


@pytest.fixture
def in_small_parts(at_scale, monkeypatch) -> None:
    """Force the large-corpus code paths: many blocks, shards and levels, and low hot-key thresholds."""
    overrides = {
        blocks: {"BLOCK_BYTES": 8000, "SHARD_KEYS": 5000},
        repeated_spans: {
            "COMMON_LOAD": 3,
            "HOT_LOAD": 20,
            "BUCKET_BYTES": 4000,
            "SHARD_BYTES": 500,
        },
        trigram_model: {"BUSY_PAIR": 2, "WAVES": 3},
        kneser_ney: {"MAX_SLOTS": 1 << 10},
        mixing: {"NODE_BITS": 2, "LANE_BITS": 3},
        tokens: {"TOKENIZE_BYTES": 20_000},
    }
    for module, constants in overrides.items():
        for name, value in constants.items():
            monkeypatch.setattr(module, name, value)


@pytest.fixture(params=["as it is", "in small parts"])
def any_scale(request) -> None:
    if request.param == "in small parts":
        request.getfixturevalue("in_small_parts")
