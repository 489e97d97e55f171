import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from grainbook.operators import joins
from grainbook.session import build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.sources import Source


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        # Use a zone with daylight saving time, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        # Avoid large memory pages and checksum files, whose overhead dominates on tiny tables.
        "spark.buffer.pageSize": "1m",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The root directory of the sample databases, with one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """A small database of edge cases: ties, nulls, extreme values and hot keys."""
    return (
        Source(tmp_path_factory.mktemp("awkward")).add(**make_edge_case_tables()).path
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return Source(tmp_path_factory.mktemp("empty")).path


@pytest.fixture
def source(tmp_path) -> Source:
    """An empty database for the test to populate."""
    return Source(tmp_path / "source")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def at_scale(spark, monkeypatch) -> Iterator[None]:
    """Force the large-table code paths by disabling automatic broadcast joins and lowering the hot-key thresholds."""
    monkeypatch.setattr(joins, "HOT_SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(joins, "HOT_SAMPLE_HITS", 8)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 3)
    monkeypatch.setattr(joins, "BLOCK_ROWS", 4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["sample", "awkward"])
def database(request) -> str:
    """The sample database with default settings, and the edge-case database with the large-table code paths."""
    if request.param == "awkward":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(request.param)
