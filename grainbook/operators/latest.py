"""Deduplicate records by keeping the latest version of each key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key_cols: list[str], order_by: str) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key. ``order_by`` is a non-null SQL expression.

    Uses an aggregate instead of a window, so partial aggregation reduces a hot key to one row per task before the
    shuffle.
    """
    value_cols_sql = ", ".join(name for name in df.columns if name not in key_cols)
    latest = df.groupBy(*key_cols).agg(
        F.expr(f"max_by(struct({value_cols_sql}), {order_by}) AS latest")
    )
    return latest.selectExpr(
        *(name if name in key_cols else f"latest.{name}" for name in df.columns)
    )
