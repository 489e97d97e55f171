"""Reconcile migrated harvests against the source, from aggregate totals down to column values."""

from pyspark.sql import DataFrame, SparkSession

from grainbook.functions.checks import pass_or_fail
from grainbook.functions.units import bushels
from grainbook.operators.frames import summarize
from grainbook.plans.reconciliation.pairing import (
    join_source_and_target,
    union_source_and_target,
    find_mismatched_rows,
)
from grainbook.sources.schemas import HARVESTS, MIGRATED_HARVESTS, VALUE_COLUMNS
from grainbook.sources.store import TableStore
from grainbook.sources.tables import Source, read_tables


def reconcile_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compare row counts and bushels by month and crop, using computed source yields and stored target yields."""
    harvests, migrated = read_tables(spark, source, HARVESTS, MIGRATED_HARVESTS)
    totals = summarize(
        union_source_and_target(
            harvests.withColumn("yield_bushels", bushels()), migrated
        ),
        ["trunc(harvest_date, 'month') AS month_start", "crop_type_id"],
        "count_if(is_source) AS source_rows",
        "count_if(NOT is_source) AS target_rows",
        "CAST(coalesce(sum(yield_bushels) FILTER (WHERE is_source), 0) AS decimal(22,2)) AS source_bushels",
        "CAST(coalesce(sum(yield_bushels) FILTER (WHERE NOT is_source), 0) AS decimal(22,2)) AS target_bushels",
    )
    return totals.withColumns(
        {
            f"{metric}_status": pass_or_fail(f"source_{metric} = target_{metric}")
            for metric in ("rows", "bushels")
        }
    )


def compute_bucket_checksums(harvests: DataFrame, bucket_ids: int) -> DataFrame:
    """Compute a row count and checksum per id range. Reads only one side, so it can run where that data is stored.

    Each row is hashed to 64 bits with two seeds, including a null flag per value, and the hashes are summed as
    decimals to avoid overflow. Unlike XOR, a sum doesn't cancel out duplicate rows.
    """
    hash_inputs = ", ".join(f"{name} IS NULL, {name}" for name in HARVESTS.names)
    hash_sums = ", ".join(
        f"sum(CAST(xxhash64({seed}, {hash_inputs}) AS decimal(20,0)))"
        for seed in (1, 2)
    )
    # DIV truncates towards zero, so adjust negative ids to get floor division.
    bucket_expr = (
        f"harvest_id DIV {bucket_ids:d} - if(harvest_id % {bucket_ids:d} < 0, 1, 0)"
    )
    return summarize(
        harvests,
        [f"{bucket_expr} AS bucket"],
        "count(*) AS row_count",
        f"sha2(concat_ws(' ', count(*), {hash_sums}), 256) AS checksum",
    )


def reconcile_checksums(
    spark: SparkSession, source: Source, *, bucket_ids: int = 1000
) -> DataFrame:
    """Compare source and target checksums per harvest id range to locate mismatches without a row-level join."""
    harvests, migrated = read_tables(spark, source, HARVESTS, MIGRATED_HARVESTS)
    source_checksums = compute_bucket_checksums(harvests, bucket_ids).toDF(
        "bucket", "source_rows", "source_checksum"
    )
    target_checksums = compute_bucket_checksums(migrated, bucket_ids).toDF(
        "bucket", "target_rows", "target_checksum"
    )
    return source_checksums.join(target_checksums, "bucket", "full").selectExpr(
        "bucket",
        "coalesce(source_rows, 0) AS source_rows",
        "coalesce(target_rows, 0) AS target_rows",
        "source_checksum",
        "target_checksum",
        "source_checksum <=> target_checksum AS is_equal",
    )


def reconcile_rows(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Return rows whose occurrence counts differ between source and target, and overwrite ``harvest_differences``.

    A changed harvest produces two rows, one for each side. The stored yield is not compared.
    """
    differences = find_mismatched_rows(
        *read_tables(spark, source, HARVESTS, MIGRATED_HARVESTS)
    )
    return TableStore(spark, target)["harvest_differences"].replace(differences)


def _column_diff_sql(name: str) -> str:
    source_col = f"source.{name}"
    target_col = f"target.{name}"
    return f"""named_struct(
        'column_name', '{name}',
        'compared', count(*),
        'became_null', count_if({source_col} IS NOT NULL AND {target_col} IS NULL),
        'became_filled', count_if({source_col} IS NULL AND {target_col} IS NOT NULL),
        'changed', count_if({source_col} != {target_col}),
        'first_harvest_id', min(if({source_col} <=> {target_col}, NULL, harvest_id)))"""


def reconcile_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Count each type of mismatch per column, for harvests present in both source and target."""
    joined = join_source_and_target(
        *read_tables(spark, source, HARVESTS, MIGRATED_HARVESTS), how="inner"
    )
    column_diffs = joined.selectExpr(
        f"array({', '.join(map(_column_diff_sql, VALUE_COLUMNS))}) AS columns"
    )
    return column_diffs.selectExpr("inline(columns)")
