"""Inject a failure at each of a job's writes in turn to simulate application crashes."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

Result = TypeVar("Result")

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopping_after(writes: int) -> Iterator[None]:
    """Allow the given number of table store writes to commit. Later writes leave uncommitted files and raise."""
    original_write = DataFrameWriter.parquet
    write_counter = itertools.count()

    def write_or_fail(writer: DataFrameWriter, path: str) -> None:
        should_fail = "/part=" in path and next(write_counter) >= writes
        original_write(
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", not should_fail
            ),
            path,
        )
        if should_fail:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with patch.object(DataFrameWriter, "parquet", write_or_fail):
        yield


def run_with_injected_failures(job: Callable[[], Result]) -> Result:
    """Retry the job until it succeeds, gradually allowing more writes before the injected failure."""
    for max_writes in itertools.chain([0, 1], itertools.count(1)):
        try:
            with stopping_after(max_writes):
                return job()
        except Exception as exc:
            if INJECTED_FAILURE_MESSAGE not in str(exc):
                raise
