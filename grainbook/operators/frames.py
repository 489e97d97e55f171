"""Helpers for building DataFrame queries and running Spark actions."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")


def summarize(df: DataFrame, group_exprs: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``group_exprs`` and aggregate with ``agg_exprs``, both given as SQL expressions."""
    return df.groupBy(*map(F.expr, group_exprs)).agg(*map(F.expr, agg_exprs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters reference it.

    Predicate pushdown inlines a regular column's expression into every filter, but does not inline a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
