"""Check each job against its DuckDB reference query, or against its declared schema and key if it has no query."""

import pytest

from grainbook.jobs import JOBS
from tests.support.compare import (
    RESULT_SPECS,
    assert_declared_result,
    assert_matches_sql,
    query,
)
from tests.support.statements import STATEMENTS


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, database, name):
    assert_matches_sql(JOBS[name](spark, database), database, STATEMENTS[name])
    if key := ", ".join(RESULT_SPECS[name].get("key", [])):
        assert not query(
            database,
            f"SELECT 1 FROM ({STATEMENTS[name]}) GROUP BY {key} HAVING count(*) > 1",
        ).fetchall()


@pytest.mark.parametrize(
    "name", [name for name in RESULT_SPECS if name not in STATEMENTS]
)
def test_job_without_reference_sql_has_declared_schema_and_unique_key(
    spark, awkward, name
):
    assert_declared_result(JOBS[name](spark, awkward), name)
