"""Repair an incorrect load or roll back to an earlier point in time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from grainbook.functions.checks import first_matching_rule
from grainbook.functions.images import with_parsed_image
from grainbook.functions.units import stored_yield
from grainbook.operators.frames import run_concurrently, summarize
from grainbook.operators.latest import latest_per_key
from grainbook.plans.reconciliation.pairing import (
    join_source_and_target,
    find_mismatched_rows,
)
from grainbook.plans.validation.acceptance import MigrationRejected
from grainbook.sources.schemas import HARVESTS, LEGACY_AUDIT_LOG, MIGRATED_HARVESTS
from grainbook.sources.scratch import materialize
from grainbook.sources.store import TableStore
from grainbook.sources.tables import Source, read_tables


def plan_repairs(harvests: DataFrame, migrated: DataFrame) -> DataFrame:
    """Return the repair ``action``, number of target rows to remove and expected row for each mismatched harvest id."""
    expected_yield = stored_yield("source.quantity", "source.unit_type")
    comparison = summarize(
        join_source_and_target(harvests, migrated).withColumn("due", expected_yield),
        ["harvest_id", "source"],
        "count(target) AS rows_removed",
        "every(source <=> target AND due <=> yield_bushels) AS is_right",
    )
    action = first_matching_rule(
        {"insert": "rows_removed = 0", "delete": "source IS NULL"}, "replace"
    )
    return (
        comparison.filter("rows_removed > 1 OR NOT is_right")
        .select(
            "harvest_id",
            action.alias("action"),
            "rows_removed",
            "source.*",
            expected_yield.alias("yield_bushels"),
        )
        .select("harvest_id", "action", "rows_removed", *MIGRATED_HARVESTS.names[1:])
    )


def repair_migrated_harvests(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Repair the target's ``migrated_harvests`` to match the source, and return the actions taken.

    Only mismatched ids are written, in a single atomic merge, so an interrupted run can't leave a partial repair.
    The job then compares the tables again and fails if any mismatches remain.
    """
    harvests, migrated = read_tables(spark, source, HARVESTS, MIGRATED_HARVESTS)
    target_table = TableStore(spark, target)["migrated_harvests"]
    target_table.start_from(migrated)
    actions = materialize(plan_repairs(harvests, target_table.read()))
    target_table.upsert(
        actions.selectExpr(*migrated.columns, "action = 'delete' AS is_deleted"),
        delete_if="is_deleted",
    )
    mismatch_count = find_mismatched_rows(
        harvests.withColumn("yield_bushels", stored_yield()), target_table.read()
    ).count()
    if mismatch_count:
        raise MigrationRejected(
            f"{mismatch_count} rows still differ from the source after the repair"
        )
    return actions


def rollback_harvests(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    to: datetime = datetime(2024, 10, 1),
) -> DataFrame:
    """Restore the harvests as of ``to`` into the new table ``rolled_back_harvests``.

    Each changed harvest is restored from the before image of its first audit log entry after that time. A missing
    before image means the harvest didn't exist yet. If the image is malformed, the id is written to
    ``unrecoverable_harvests`` instead. The result is the union of both tables.
    """
    harvests, audit_log = read_tables(spark, source, HARVESTS, LEGACY_AUDIT_LOG)
    later_entries = audit_log.filter(f"change_date > TIMESTAMP_NTZ '{to}'").select(
        "harvest_id", "audit_id", "old_value"
    )
    first_entries = with_parsed_image(
        latest_per_key(later_entries, ["harvest_id"], "~audit_id"), "old"
    )
    outcome = first_matching_rule(
        {"restored": "old IS NOT NULL", "unrecoverable": "old_value IS NOT NULL"}
    )
    before_images = materialize(
        first_entries.select(
            "harvest_id", "old.*", outcome.alias("outcome"), "audit_id"
        )
    )
    unchanged = harvests.join(before_images, "harvest_id", "left_anti").selectExpr(
        "*", "'unchanged' AS outcome"
    )
    rolled_back = unchanged.unionByName(
        before_images.filter("outcome = 'restored'"), allowMissingColumns=True
    )
    unrecoverable = before_images.filter("outcome = 'unrecoverable'").select(
        "harvest_id", "outcome", "audit_id"
    )

    store = TableStore(spark, target)
    rolled_back, unrecoverable = run_concurrently(
        spark,
        lambda: store["rolled_back_harvests"].replace(rolled_back),
        lambda: store["unrecoverable_harvests"].replace(unrecoverable),
    )
    return rolled_back.unionByName(unrecoverable, allowMissingColumns=True)
