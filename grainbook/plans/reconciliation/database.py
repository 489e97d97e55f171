"""Verify that a migrated target and its quarantine tables contain every row and value of the source.

Each side reduces its rows to 128-bit hashes before the comparison, so only ids and hashes are shuffled.
"""

from collections.abc import Mapping
from contextlib import suppress
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainbook.functions.checks import pass_or_fail
from grainbook.functions.polygons import polygon
from grainbook.functions.units import bushels
from grainbook.operators.frames import run_concurrently, summarize, union_all
from grainbook.plans.migration.database import migrate_database
from grainbook.plans.migration.screening import with_orphan_flag
from grainbook.plans.validation.acceptance import MigrationRejected
from grainbook.sources.schemas import (
    HARVESTS,
    MIGRATED_HARVESTS,
    SOURCE_TABLES,
    TARGET_TABLES,
    TableSpec,
)
from grainbook.sources.scratch import materialize
from grainbook.sources.store import TableStore
from grainbook.sources.tables import Source, read_stored, read_table

_HASH_COLUMNS = ("hash_1", "hash_2")
_SIDES = ("source", "target")
_COUNT_COLUMNS = ("source_rows", "loaded_rows", "quarantined_rows")

# Sum each hash's quotient and remainder by this base separately: summing whole hashes needs a slow, large decimal type.
_HASH_SPLIT_BASE = 1 << 32
_HASH_HALVES = {"high": f"DIV {_HASH_SPLIT_BASE}", "low": f"% {_HASH_SPLIT_BASE}"}
_HASH_SUM_COLUMNS = tuple(map("_".join, product(_SIDES, _HASH_COLUMNS, _HASH_HALVES)))

# SQL expression for each issue count, evaluated on the per-id aggregates.
_ISSUE_CONDITIONS = {
    "missing_ids": "loaded_rows + quarantined_rows = 0",
    "extra_ids": "source_rows = 0",
    "repeated_ids": "loaded_rows + quarantined_rows > 1",
    "changed_ids": "source_rows > 0 AND differs",
    "orphan_rows": "orphans",
    "wrong_yields": "miscomputed",
}


def _hash_rows(df: DataFrame, spec: TableSpec, origin: str, *flags: str) -> DataFrame:
    """Hash each row, ignoring the expected migration changes: filled defaults and polygon byte order."""
    df = df.fillna(spec.defaults)
    if "gps_boundary" in spec.names:
        df = df.withColumn("gps_boundary", F.coalesce(polygon()["wkb"], "gps_boundary"))
    hash_inputs = ", ".join(f"{name} IS NULL, {name}" for name in spec.names)
    hash_exprs = (
        f"xxhash64('{name}', {hash_inputs}) AS {name}" for name in _HASH_COLUMNS
    )
    flags = flags or ("false AS is_orphan", "false AS is_miscomputed")
    return df.selectExpr(
        f"{spec.key} AS row_id", f"'{origin}' AS origin", *hash_exprs, *flags
    )


def _hash_loaded_rows(
    df: DataFrame, spec: TableSpec, parent_tables: Mapping[str, DataFrame]
) -> DataFrame:
    is_yield_correct = (
        F.col("yield_bushels") == bushels() if spec == HARVESTS else F.lit(True)
    )
    flagged = with_orphan_flag(df, spec, parent_tables).withColumn(
        "is_miscomputed", ~is_yield_correct.eqNullSafe(True)
    )
    return _hash_rows(flagged, spec, "loaded", "is_orphan", "is_miscomputed")


def _build_comparison_aggregates(table_name: str) -> Column:
    """Build a struct of aggregates comparing an id's source rows with its rows in one target table."""
    source_filter = "copy IS NULL"
    target_filter = f"copy = '{table_name}'"
    hash_sum_exprs = (
        f"coalesce(sum({name} {_HASH_HALVES[half]}) FILTER (WHERE {condition}), 0) AS {side}_{name}_{half}"
        for (side, condition), name, half in product(
            zip(_SIDES, (source_filter, target_filter)), _HASH_COLUMNS, _HASH_HALVES
        )
    )
    agg_exprs = (
        f"'{table_name}' AS table_name",
        f"count_if({source_filter}) AS source_rows",
        f"count_if({target_filter} AND origin = 'loaded') AS loaded_rows",
        f"count_if({target_filter} AND origin = 'quarantined') AS quarantined_rows",
        f"count_if({target_filter} AND is_orphan) AS orphans",
        f"count_if({target_filter} AND is_miscomputed) AS miscomputed",
        *(
            f"max({name}) FILTER (WHERE {source_filter} OR {target_filter}) AS max_{name}"
            for name in _HASH_COLUMNS
        ),
        *hash_sum_exprs,
    )
    return F.struct(*map(F.expr, agg_exprs))


def _compute_reconciliation_stats(
    source_hashes: DataFrame, target_hashes: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute row counts, hash sums and issue counts for each target table, keyed by name in ``target_hashes``.

    Each failing id gets its own row, and all other ids are aggregated into one row with a null ``row_id``. The source
    is read and shuffled only once, regardless of the number of target tables.
    """
    all_hashes = union_all(
        df.withColumn("copy", F.lit(name))
        for name, df in {None: source_hashes, **target_hashes}.items()
    )
    row_count_sql = " + ".join(_COUNT_COLUMNS)
    # The hashes are all equal if and only if sum = count * max.
    mismatch_sql = " OR ".join(
        f"source_{name}_{half} + target_{name}_{half} != ({row_count_sql}) * (max_{name} {_HASH_HALVES[half]})"
        for name, half in product(_HASH_COLUMNS, _HASH_HALVES)
    )
    stats_by_id = (
        all_hashes.groupBy("row_id")
        .agg(
            F.array(*map(_build_comparison_aggregates, target_hashes)).alias("figures")
        )
        .select("row_id", F.inline("figures"))
        .filter(f"{row_count_sql} > 0")
        .withColumn("differs", F.expr(mismatch_sql))
        .selectExpr(
            "*",
            *(
                f"CAST({condition} AS bigint) AS {issue}"
                for issue, condition in _ISSUE_CONDITIONS.items()
            ),
        )
    )
    return summarize(
        stats_by_id,
        [
            "table_name",
            f"if({' + '.join(_ISSUE_CONDITIONS)} > 0, row_id, NULL) AS row_id",
        ],
        *(
            f"sum({column}) AS {column}"
            for column in (*_COUNT_COLUMNS, *_ISSUE_CONDITIONS, *_HASH_SUM_COLUMNS)
        ),
    )


def _checksum(side: str) -> str:
    row_count_sql = (
        "source_rows" if side == "source" else "loaded_rows + quarantined_rows"
    )
    hash_exprs = (
        f"CAST({side}_{name}_high AS decimal(20,0)) * {_HASH_SPLIT_BASE} + {side}_{name}_low"
        for name in _HASH_COLUMNS
    )
    totals_sql = ", ".join(
        f"coalesce(sum({expr}), 0)" for expr in (row_count_sql, *hash_exprs)
    )
    return f"sha2(concat_ws(' ', {totals_sql}), 256) AS {side}_checksum"


def reconcile_database(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Compare all six source tables with a migration's loaded and quarantined rows, and report one row per table.

    The migrated tables are not modified, and a missing table or column fails the job. If no target is given, a trial
    migration runs first. If the source has ``migrated_harvests``, it is also checked, as a second load of the harvests.

    Overwrites ``database_report`` with the report, and ``database_findings`` with each failing id's table and issues.
    """
    store = TableStore(spark, target)
    if target is None:
        migrate_database(spark, source, store.root)
    source_hashes = {
        spec: _hash_rows(read_table(spark, source, spec), spec, "source")
        for spec in SOURCE_TABLES
    }
    target_tables = {
        name: read_stored(store[name], spec) for name, spec in TARGET_TABLES.items()
    }
    target_hashes = {
        spec: {
            spec.name: _hash_loaded_rows(
                target_tables[spec.name], spec, target_tables
            ).unionByName(
                _hash_rows(
                    read_stored(store.quarantine(spec.name), spec), spec, "quarantined"
                )
            )
        }
        for spec in SOURCE_TABLES
    }
    with suppress(FileNotFoundError):
        migrated_harvests = read_table(spark, source, MIGRATED_HARVESTS)
        target_hashes[HARVESTS][MIGRATED_HARVESTS.name] = _hash_loaded_rows(
            migrated_harvests, HARVESTS, target_tables
        )

    stats = materialize(
        union_all(
            _compute_reconciliation_stats(source_hashes[spec], target_hashes[spec])
            for spec in SOURCE_TABLES
        )
    )
    table_names = [name for spec in SOURCE_TABLES for name in target_hashes[spec]]
    all_tables = spark.range(1).select(
        F.explode(F.lit(table_names)).alias("table_name")
    )
    report = summarize(
        stats.unionByName(all_tables, allowMissingColumns=True),
        ["table_name"],
        *(
            f"coalesce(sum({column}), 0) AS {column}"
            for column in (*_COUNT_COLUMNS, *_ISSUE_CONDITIONS)
        ),
        *map(_checksum, _SIDES),
    ).withColumn("status", pass_or_fail(f"{' + '.join(_ISSUE_CONDITIONS)} = 0"))
    findings = stats.unpivot(
        ["table_name", "row_id"], list(_ISSUE_CONDITIONS), "finding", "issue_count"
    )
    _, written_report = run_concurrently(
        spark,
        lambda: store["database_findings"].replace(findings.filter("issue_count > 0")),
        lambda: store["database_report"].replace(report),
    )
    return written_report


def assert_database_reconciles(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the reconciliation report, then raise ``MigrationRejected`` unless all six target tables pass."""
    report = reconcile_database(spark, source, target)
    failed_tables = report.filter(
        f"status = 'FAIL' AND table_name != '{MIGRATED_HARVESTS.name}'"
    ).orderBy("table_name")
    errors = [
        f"{row.table_name} has {row[issue]} {issue}"
        for row in failed_tables.collect()
        for issue in _ISSUE_CONDITIONS
        if row[issue]
    ]
    if errors:
        raise MigrationRejected(", ".join(errors))
    return report
