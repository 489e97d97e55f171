"""Check a row against its table's declared constraints."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from grainbook.sources.schemas import TableSpec


def first_matching_rule(
    rules: Mapping[str, str | Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first rule whose condition is true."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for name, condition in rules.items():
        case_expr = case_expr.when(
            F.expr(condition) if isinstance(condition, str) else condition, name
        )
    return case_expr.otherwise(otherwise)


def pass_or_fail(condition: str) -> Column:
    """Return 'PASS' if the condition is true, or 'FAIL' if it is false or null."""
    return F.expr(f"if({condition}, 'PASS', 'FAIL')")


def any_null(columns: Iterable[str]) -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))


def first_overlong_column(spec: TableSpec) -> Column:
    """Return the name of the first column that exceeds its declared length in code points, or null if none does."""
    cases = " ".join(
        f"WHEN length({name}) > {limit} THEN '{name}'"
        for name, limit in spec.lengths.items()
    )
    return F.expr(f"CASE {cases} END")


def any_overlong(spec: TableSpec) -> Column:
    return first_overlong_column(spec).isNotNull()
