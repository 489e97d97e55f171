"""Scalable lag, lead, running totals and ranks for groups of any size.

A standard window sorts each group in a single task. This module first range-partitions the ordering column into slices
of roughly equal row counts. Windows run per group and slice, and only one or two rows per slice are needed to combine
results across slices. The split points are sampled but only affect load balancing: all results are exact.
"""

from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainbook.functions.times import epoch_seconds
from grainbook.operators.frames import summarize
from grainbook.operators.joins import lookup, materialize_for_join

SLICE_ROWS = 5_000_000
MAX_SLICES = 50_000
_SAMPLES_PER_SLICE = 30
_SLICE_COLUMN = "_slice"


def _to_sortable_double(df: DataFrame, column: str) -> Column:
    """Convert the column to a double using a monotonically non-decreasing mapping."""
    is_timestamp = dict(df.dtypes)[column] == "timestamp_ntz"
    return (epoch_seconds(column) if is_timestamp else F.col(column)).cast("double")


def _over_clause(
    partition_cols: list[str], order_by: str | None = None, frame: str = ""
) -> str:
    partition_by = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    return f"OVER ({partition_by} {f'ORDER BY {order_by}' if order_by else ''} {frame})"


def _running_sum_sql(expr: str, partition_cols: list[str], order_by: str) -> str:
    return f"sum({expr}) {_over_clause(partition_cols, order_by, 'ROWS UNBOUNDED PRECEDING')}"


@dataclass(frozen=True)
class Ordering:
    """A sort order on one numeric or timestamp column. The ordering and grouping columns must be non-null."""

    column: str
    cuts: tuple[float, ...]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Ordering":
        """Estimate split points from a stored table. They can be reused for any DataFrame derived from it."""
        spark = df.sparkSession
        row_count = df.count()
        parallelism = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        num_slices = min(max(4 * parallelism, row_count // SLICE_ROWS), MAX_SLICES)
        fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / max(row_count, 1))
        sample = df.select(_to_sortable_double(df, column).alias("number")).sample(
            fraction, seed=0
        )
        splits = sample.approxQuantile(
            "number", [i / num_slices for i in range(1, num_slices)], 0.25 / num_slices
        )
        return cls(column, tuple(sorted(set(splits))) or (0.0,))

    def with_previous(
        self, df: DataFrame, group_cols: list[str], expr: str, output_col: str
    ) -> DataFrame:
        """Add the lag of SQL expression ``expr`` per group, null for the first row. The ordering must have no ties."""
        return self._with_neighbour(df, group_cols, expr, output_col, self.column)

    def with_next(
        self, df: DataFrame, group_cols: list[str], expr: str, output_col: str
    ) -> DataFrame:
        """Add the lead of SQL expression ``expr`` per group, null for the last row. The ordering must have no ties."""
        return self._with_neighbour(
            df, group_cols, expr, output_col, f"{self.column} DESC"
        )

    def with_running_total(
        self, df: DataFrame, group_cols: list[str], expr: str, output_col: str
    ) -> DataFrame:
        """Add the cumulative sum of ``expr`` per group, including the current row. ``expr`` must be non-null."""
        sliced = self._sliced(df)
        slice_key = [*group_cols, _SLICE_COLUMN]
        offsets = summarize(sliced, slice_key, f"sum({expr}) AS _total").selectExpr(
            *slice_key,
            f"{_running_sum_sql('_total', group_cols, _SLICE_COLUMN)} - _total AS _offset",
        )
        return sliced.join(offsets, slice_key).selectExpr(
            *df.columns,
            f"_offset + {_running_sum_sql(expr, slice_key, self.column)} AS {output_col}",
        )

    def values_at(
        self, df: DataFrame, group_cols: list[str], positions: str
    ) -> DataFrame:
        """Return the ordering column's values at the given 1-based ranks within each group.

        ``positions`` is an SQL array expression in terms of ``group_rows``. The result has the grouping columns,
        ``group_rows``, ``position`` and the ordering column. Per-slice counts identify the slices that contain a
        requested rank, and only their distinct values are shuffled and sorted.
        """
        sliced = self._sliced(df.select(*group_cols, self.column))
        slice_key = [*group_cols, _SLICE_COLUMN]
        target_slices = (
            summarize(sliced, slice_key, "count(*) AS _rows")
            .selectExpr(
                "*",
                f"sum(_rows) {_over_clause(group_cols)} AS group_rows",
                f"{_running_sum_sql('_rows', group_cols, _SLICE_COLUMN)} AS _end",
            )
            .selectExpr(
                *slice_key,
                "group_rows",
                "_end - _rows AS _offset",
                f"filter(array_distinct({positions}), p -> p > _end - _rows AND p <= _end) AS _positions",
            )
            .filter("size(_positions) > 0")
        )
        candidates = lookup(
            sliced, materialize_for_join(target_slices), slice_key, "inner"
        )
        return (
            summarize(candidates, candidates.columns, "count(*) AS _copies")
            .selectExpr(
                "*",
                f"_offset + {_running_sum_sql('_copies', slice_key, self.column)} AS _end",
            )
            .selectExpr(
                *group_cols,
                "group_rows",
                "explode(filter(_positions, p -> p > _end - _copies AND p <= _end)) AS position",
                self.column,
            )
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        bucketizer = Bucketizer(
            splits=[float("-inf"), *self.cuts, float("inf")],
            inputCol="_number",
            outputCol=_SLICE_COLUMN,
        )
        sliced = bucketizer.transform(
            df.withColumn("_number", _to_sortable_double(df, self.column))
        )
        return sliced.selectExpr(
            *df.columns, f"CAST({_SLICE_COLUMN} AS int) AS {_SLICE_COLUMN}"
        )

    def _with_neighbour(
        self,
        df: DataFrame,
        group_cols: list[str],
        expr: str,
        output_col: str,
        order_by: str,
    ) -> DataFrame:
        slice_window = _over_clause([*group_cols, _SLICE_COLUMN], order_by)
        lagged = self._sliced(df).selectExpr(
            *df.columns,
            f"lag({expr}) {slice_window} AS {output_col}",
            f"lag({self.column}) {slice_window} IS NULL AS _opens",
            f"lead({self.column}) {slice_window} IS NULL AS _closes",
        )
        # Lag over the boundary rows only, so each slice's first row gets its value from the previous slice's last row.
        boundaries = lagged.filter("_opens OR _closes").withColumn(
            output_col, F.expr(f"lag({expr}) {_over_clause(group_cols, order_by)}")
        )
        return (
            lagged.filter("NOT _opens")
            .unionByName(boundaries.filter("_opens"))
            .drop("_opens", "_closes")
        )
