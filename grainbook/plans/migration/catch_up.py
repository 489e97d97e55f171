"""Apply the change feed to a snapshot of the harvests.

Every change contains the full new row, so only a harvest's highest ``change_id`` matters. Duplicates, arrival order
and before images don't affect the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainbook.functions.units import stored_yield
from grainbook.operators.joins import materialize_for_join, prefilter_by_batch
from grainbook.operators.latest import latest_per_key
from grainbook.sources.schemas import (
    HARVEST_CHANGES,
    HARVESTS,
    TARGET_HARVESTS,
    VALUE_COLUMNS,
)
from grainbook.sources.scratch import materialize
from grainbook.sources.store import TableStore
from grainbook.sources.tables import Source, read_tables


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each changed harvest's latest state: ``last_change_id``, ``is_deleted`` and the target columns.

    Value columns are null for deletes. On a stream this is a stateful aggregation, which in update mode emits the
    harvests affected by each micro-batch.
    """
    states = changes.selectExpr(
        "harvest_id",
        "change_id AS last_change_id",
        "new_field_id IS NULL AS is_deleted",
        *(
            f"if(new_field_id IS NULL, NULL, new_{name}) AS {name}"
            for name in VALUE_COLUMNS
        ),
    )
    latest = latest_per_key(states, ["harvest_id"], "last_change_id").withColumn(
        "yield_bushels", stored_yield()
    )
    return latest.select(
        "harvest_id", "last_change_id", "is_deleted", *TARGET_HARVESTS.names[1:]
    )


def apply_changes(snapshot: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes, such as those from ``get_latest_changes``, to a snapshot keyed by its first column."""
    latest_changes = materialize_for_join(latest_changes)
    unchanged = snapshot.join(latest_changes, snapshot.columns[0], "left_anti")
    return unchanged.unionByName(
        latest_changes.filter("NOT is_deleted").select(*snapshot.columns)
    )


def filter_newer_states(states: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep harvest states that are new or newer than their ``existing`` row, and attach that row as ``before``."""
    before = prefilter_by_batch(existing, states, "harvest_id").selectExpr(
        "harvest_id", "struct(*) AS before"
    )
    return states.join(before, "harvest_id", "left").filter(
        "(before.last_change_id >= last_change_id) IS NOT TRUE"
    )


def apply_harvest_changes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply the change feed to the target's ``harvests`` and return each harvest with its ``last_change_id``.

    If the target has no harvests table, it is initialized from the source snapshot. The table is left compacted, so
    reading it is a plain scan. Applied changes, including deletes, are logged after the write. An interrupted run is
    therefore safe to retry, and a late-arriving change can't overwrite a newer row or restore a deleted one.
    """
    snapshot, changes = read_tables(spark, source, HARVESTS, HARVEST_CHANGES)
    store = TableStore(spark, target)
    harvests = store["harvests"]
    pending = get_latest_changes(changes)
    if harvests.exists():
        pending = materialize(
            filter_newer_states(
                pending, store["applied_harvest_changes"].read_or_empty(pending)
            ).drop("before")
        )
        if not pending.isEmpty():
            harvests.upsert(pending, delete_if="is_deleted")
        harvests.compact()
    else:
        pending = materialize(pending)
        initial_load = snapshot.withColumns(
            {
                "yield_bushels": stored_yield(),
                "last_change_id": F.lit(None).cast("bigint"),
            }
        )
        harvests.replace(
            apply_changes(
                initial_load.select(*TARGET_HARVESTS.names, "last_change_id"), pending
            )
        )
    store["applied_harvest_changes"].upsert(
        pending.select("harvest_id", "last_change_id")
    )
    return harvests.read().select(*TARGET_HARVESTS.names, "last_change_id")
