"""Apply the member and harvest feeds to the migrated database while enforcing its constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainbook.operators.frames import run_concurrently, union_all
from grainbook.operators.joins import prefilter_by_batch
from grainbook.operators.latest import latest_per_key
from grainbook.plans.members.sync import UPDATE_ORDER, get_latest_updates
from grainbook.plans.migration.catch_up import get_latest_changes, apply_changes
from grainbook.plans.migration.database import load_unfinished_tables, verified_outcomes
from grainbook.plans.migration.screening import LOADED, load, screen_after_parents
from grainbook.sources.schemas import (
    FARM_FIELDS,
    HARVEST_CHANGES,
    HARVESTS,
    MEMBER_ACCOUNTS,
    MEMBER_UPDATES,
    SOURCE_TABLES,
    TableSpec,
)
from grainbook.sources.scratch import materialize
from grainbook.sources.store import TableStore
from grainbook.sources.stored import StoredTable
from grainbook.sources.tables import Source, read_table, read_tables

# The tables whose outcomes the feeds can change, in dependency order (parents first).
_AFFECTED_TABLES = (MEMBER_ACCOUNTS, FARM_FIELDS, HARVESTS)
_ROW_KEY = ["table_name", "row_id"]


def _read_quarantine_outcomes(store: TableStore, outcome_column: str) -> DataFrame:
    return union_all(
        store.quarantine(spec.name)
        .read()
        .selectExpr(
            f"'{spec.name}' AS table_name",
            f"{spec.key} AS row_id",
            f"outcome AS {outcome_column}",
        )
        for spec in _AFFECTED_TABLES
    )


def _upsert_latest_versions(
    state_table: StoredTable, feed: DataFrame, order_by: str
) -> DataFrame:
    """Persist the latest version of each key, so that later feeds don't need to replay earlier rows."""
    return state_table.replace(
        latest_per_key(
            state_table.read_or_empty(feed).unionByName(feed), state_table.key, order_by
        )
    )


def _compare_feed_rows(
    spec: TableSpec, snapshot: DataFrame, latest_changes: DataFrame
) -> DataFrame:
    """Flag whether each row in the feed was absent from the snapshot, is now deleted, or has changed values."""
    row_struct = F.struct(*spec.names)
    before = prefilter_by_batch(snapshot, latest_changes, spec.key).select(
        spec.key, row_struct.alias("old")
    )
    return (
        latest_changes.select(spec.key, "is_deleted", row_struct.alias("new"))
        .join(before, spec.key, "left")
        .selectExpr(
            f"'{spec.name}' AS table_name",
            f"{spec.key} AS row_id",
            "old IS NULL AS was_absent",
            "is_deleted AS is_absent",
            "old IS NOT NULL AND NOT is_deleted AND old != new AS values_changed",
        )
    )


def cutover_database(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply member updates and harvest changes to the migrated target, and return the affected rows.

    An empty target is migrated first. Accounts, fields and harvests are then revalidated with their final values:
    correcting an account releases its fields and their harvests from quarantine, and deleting one quarantines them.
    The written tables go through the same verification as a migration. An interrupted run is safe to retry.

    The result is always a diff against the initial migration, regardless of later runs. An outcome is null where the
    row doesn't exist. The feeds and prices may be stored in separate directories; see ``Inputs``.
    """
    snapshots = {spec.name: read_table(spark, source, spec) for spec in SOURCE_TABLES}
    updates, changes = read_tables(spark, source, MEMBER_UPDATES, HARVEST_CHANGES)
    store = TableStore(spark, target)
    load_unfinished_tables(snapshots, store)
    store["cutover_first_refusals"].start_from(
        _read_quarantine_outcomes(store, "old_outcome")
    )

    latest_updates, latest_changes = run_concurrently(
        spark,
        lambda: _upsert_latest_versions(
            store["cutover_member_updates"],
            updates.filter("member_id IS NOT NULL"),
            UPDATE_ORDER,
        ),
        lambda: _upsert_latest_versions(
            store["cutover_harvest_changes"],
            get_latest_changes(changes),
            "last_change_id",
        ),
    )
    updates_to_apply = materialize(
        get_latest_updates(latest_updates, snapshots[MEMBER_ACCOUNTS.name], None)
    )
    changes_by_table = {MEMBER_ACCOUNTS: updates_to_apply, HARVESTS: latest_changes}
    final_tables = snapshots | {
        spec.name: apply_changes(snapshots[spec.name], df)
        for spec, df in changes_by_table.items()
    }
    for spec in _AFFECTED_TABLES:
        load(
            store, spec.name, screen_after_parents(final_tables[spec.name], spec, store)
        )
    verified_outcomes(final_tables, store)

    return (
        union_all(
            _compare_feed_rows(spec, snapshots[spec.name], df)
            for spec, df in changes_by_table.items()
        )
        .join(store["cutover_first_refusals"].read(), _ROW_KEY, "full")
        .join(_read_quarantine_outcomes(store, "new_outcome"), _ROW_KEY, "full")
        .selectExpr(
            *_ROW_KEY,
            f"if(was_absent, NULL, coalesce(old_outcome, '{LOADED}')) AS old_outcome",
            f"if(is_absent, NULL, coalesce(new_outcome, '{LOADED}')) AS new_outcome",
            "values_changed IS TRUE AS values_changed",
        )
        .filter("old_outcome IS DISTINCT FROM new_outcome OR values_changed")
    )
