"""Measure a job's input and shuffle volume using Spark stage metrics."""

from collections.abc import Callable, Iterator
from contextlib import suppress

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _iter_job_stages(
    spark: SparkSession, job: Callable[[], object]
) -> Iterator[JavaObject]:
    sc = spark.sparkContext._jsc.sc()
    first_job_id = sc.dagScheduler().numTotalJobs()
    job()
    sc.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, sc.dagScheduler().numTotalJobs()),
    )
    for stage_id in {stage_id for info in jobs for stage_id in info.stageIds}:
        # In a long-running session, skipped stages may already have been evicted from the status store.
        with suppress(Py4JJavaError):
            yield sc.statusStore().lastStageAttempt(stage_id)


def measure_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job and return the number of rows its tasks read from files."""
    return sum(stage.inputRecords() for stage in _iter_job_stages(spark, job))


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job and return its total shuffle write size in bytes."""
    return sum(stage.shuffleWriteBytes() for stage in _iter_job_stages(spark, job))
