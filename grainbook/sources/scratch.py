"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from grainbook.sources.folders import resolve_hadoop_path

_materialized_paths: ContextVar[list[str]] = ContextVar("materialized")


def new_scratch_path(spark: SparkSession) -> str:
    """A new path below the folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="grainbook-"))
        checkpoint_dir = sc.getCheckpointDir()
    return (
        f"{checkpoint_dir.rstrip('/')}/grainbook-{sc.applicationId}/{uuid.uuid4().hex}"
    )


def _read_back(df: DataFrame, path: str) -> DataFrame:
    _materialized_paths.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write the DataFrame and read it back to truncate its lineage and give Spark accurate size statistics.

    ``options`` are passed to the Parquet writer.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.options(**(options or {})).parquet(path)
    return _read_back(df, path)


def materialize_outcome(
    spark: SparkSession,
    build_result: Callable[[], DataFrame],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialize the DataFrame returned by ``build_result`` and delete any intermediate results it materialized."""
    path = new_scratch_path(spark)
    with temporary_results(spark):
        df = build_result()
        df.write.options(**(options or {})).parquet(path)
    return _read_back(df, path)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that ``materialize`` created within this context.

    DataFrames built inside the context must not be used after it exits.
    """
    created_paths: list[str] = []
    token = _materialized_paths.set(created_paths)
    try:
        yield
    finally:
        _materialized_paths.reset(token)
        for path in created_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
