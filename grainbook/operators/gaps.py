"""Find gaps in a column of integer ids without sorting the ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainbook.operators.frames import summarize

# Ranges are merged in stages: grouped by the id shifted right by each of these bit counts, then all together. No
# task sorts more than 2 ** 22 rows of one group, regardless of the id distribution.
_MERGE_BITS = (20, 42)

# Gaps compare by length, with ties going to the lower start. The bitwise complement reverses integer ordering.
_GAP_STRUCT_SQL = (
    "named_struct('length', CAST({length} AS bigint), 'flipped_start', ~({start}))"
)


def build_id_bitmaps(ids: DataFrame, *group_columns: str) -> DataFrame:
    """Return one row per non-empty range of 64 ``id`` values, with a ``bits`` bitmap marking the ids in use.

    Consecutive ids are clustered in the files, so this shuffles up to 64 times fewer rows than grouping by id.
    """
    return summarize(
        ids,
        [*group_columns, "shiftright(id, 6) AS word"],
        "count(*) AS row_count",
        "min(id) AS min_id",
        "max(id) AS max_id",
        "bit_or(shiftleft(1L, CAST(id & 63 AS int))) AS bits",
    )


def _words(ids: DataFrame, group_column: str) -> DataFrame:
    """Return one id range per 64-bit bitmap word, with its gap count and largest gap."""
    largest_gap_sql = _GAP_STRUCT_SQL.format(
        length="length(array_max(holes))",
        start="min_id + (instr(used, array_max(holes)) - 1)",
    )
    return (
        build_id_bitmaps(ids, group_column)
        .selectExpr("*", "trim(BOTH '0' FROM reverse(bin(bits))) AS used")
        .selectExpr("*", "regexp_extract_all(used, '0+', 0) AS holes")
        .selectExpr(
            "*",
            "size(holes) AS gap_count",
            f"if(size(holes) > 0, {largest_gap_sql}, NULL) AS gap",
        )
    )


def _merge_ranges(ranges: DataFrame, group_columns: list[str]) -> DataFrame:
    """Merge the id ranges into one per group, aggregating the gaps within and between them."""
    gap_before_sql = _GAP_STRUCT_SQL.format(
        length="min_id - 1 - before", start="before + 1"
    )
    return summarize(
        ranges.selectExpr(
            "*",
            f"lag(max_id) OVER (PARTITION BY {', '.join(group_columns)} ORDER BY min_id) AS before",
        ).selectExpr(
            "*", f"if(before + 1 < min_id, {gap_before_sql}, NULL) AS gap_before"
        ),
        group_columns,
        "sum(row_count) AS row_count",
        "min(min_id) AS min_id",
        "max(max_id) AS max_id",
        "sum(gap_count) + count(gap_before) AS gap_count",
        "max(greatest(gap, gap_before)) AS gap",
    )


def id_gaps(ids: DataFrame, group_column: str) -> DataFrame:
    """Return each group's row count, minimum and maximum ``id``, gap count, and largest gap (the first if tied)."""
    ranges = _words(ids, group_column)
    for shift in _MERGE_BITS:
        ranges = _merge_ranges(
            ranges.withColumn("span", F.shiftright("min_id", shift)),
            [group_column, "span"],
        )
    return _merge_ranges(ranges, [group_column]).selectExpr(
        group_column,
        "row_count",
        "min_id",
        "max_id",
        "gap_count",
        "coalesce(gap.length, 0) AS largest_gap",
        "~gap.flipped_start AS largest_gap_start",
    )
