"""Compare a job's result with expected rows from DuckDB or Python, ignoring row order."""

import io
import math
import re
import tomllib
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.support.sources import SPECS

RESULT_SPECS = tomllib.loads(Path(__file__).with_name("results.toml").read_text())


def query(source: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the tables in a source directory."""
    connection = duckdb.connect()
    for name in SPECS:
        path = Path(source) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection.execute(sql)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given column expressions (all columns by default) as sorted tuples."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(df: DataFrame, expected_rows: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, using a tolerance for doubles and exact equality otherwise.

    Also fails if the physical plan contains a Cartesian product, a nested loop join or a row-at-a-time Python UDF.
    """
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
    )
    actual = collect_tuples(df)
    expected = _sort_rows(expected_rows)
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not all(map(_values_match, left, right))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first:\n  found {mismatches[0][0]}\n wanted {mismatches[0][1]}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def assert_declared_result(df: DataFrame, job_name: str) -> None:
    """Assert that the result has the job's declared schema and no duplicate keys."""
    assert ", ".join(map(" ".join, df.dtypes)) == " ".join(
        RESULT_SPECS[job_name]["columns"].split()
    )
    if "key" in RESULT_SPECS[job_name]:
        keys = collect_tuples(df, *RESULT_SPECS[job_name]["key"])
        assert len(set(keys)) == len(keys)


def assert_matches_sql(df: DataFrame, source: str, sql: str) -> None:
    cursor = query(source, sql)
    assert df.columns == [column[0] for column in cursor.description]
    assert_same_rows(df, cursor.fetchall())
