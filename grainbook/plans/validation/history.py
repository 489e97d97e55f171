"""Reconcile the legacy audit log and the change feed with the harvest data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainbook.functions.checks import first_matching_rule
from grainbook.functions.images import change_feed_image, values, with_parsed_image
from grainbook.operators.joins import prefilter_by_batch
from grainbook.operators.latest import latest_per_key
from grainbook.operators.ordering import Ordering
from grainbook.sources.schemas import (
    HARVEST_CHANGES,
    HARVESTS,
    LEGACY_AUDIT_LOG,
    VALUE_COLUMNS,
)
from grainbook.sources.tables import Source, read_tables


def validate_audit_coverage(
    spark: SparkSession, source: Source, *, log_start: date = date(2024, 1, 1)
) -> DataFrame:
    """Validate the legacy audit trigger: return harvests whose current state doesn't match their latest log entry.

    Harvests created before ``log_start`` do not require an entry.
    """
    audit_log, harvests = read_tables(spark, source, LEGACY_AUDIT_LOG, HARVESTS)
    entries = audit_log.selectExpr(
        "harvest_id", "audit_id AS last_audit_id", "new_value"
    )
    latest_entries = with_parsed_image(
        latest_per_key(entries, ["harvest_id"], "last_audit_id"), "new"
    )
    finding_rules = {
        "unlogged_delete": "present IS NULL AND new_value IS NOT NULL",
        "unlogged": f"last_audit_id IS NULL AND present.created_date >= TIMESTAMP_NTZ '{log_start}'",
        "logged_as_deleted": "present IS NOT NULL AND last_audit_id IS NOT NULL AND new_value IS NULL",
        "unreadable": "new_value IS NOT NULL AND new IS NULL",
        "stale": "new != present",
    }
    return (
        harvests.select("harvest_id", values().alias("present"))
        .join(latest_entries, "harvest_id", "full")
        .select(
            "harvest_id",
            first_matching_rule(finding_rules).alias("finding"),
            "last_audit_id",
        )
        .filter("finding IS NOT NULL")
    )


def validate_change_chain(spark: SparkSession, source: Source) -> DataFrame:
    """Detect gaps in the change feed: return changes whose before image differs from the harvest's last known state.

    The last known state is the previous change's after image, or the snapshot row for a harvest's first change.
    """
    changes, harvests = read_tables(spark, source, HARVEST_CHANGES, HARVESTS)
    change_images = changes.dropDuplicates(["change_id"]).select(
        "change_id",
        "harvest_id",
        change_feed_image("old").alias("old"),
        change_feed_image("new").alias("new"),
    )
    changes_with_previous = Ordering.of(changes, "change_id").with_previous(
        change_images, ["harvest_id"], "struct(change_id, new)", "previous"
    )
    common_columns = [
        "change_id",
        "harvest_id",
        "previous.change_id AS previous_change_id",
        "old",
    ]
    subsequent_changes = changes_with_previous.filter(
        "previous IS NOT NULL"
    ).selectExpr(*common_columns, "previous.new AS state")
    # Join only each harvest's first change to the snapshot, so frequently updated harvests don't skew the join.
    snapshot = prefilter_by_batch(harvests, changes, "harvest_id").select(
        "harvest_id", values().alias("state")
    )
    first_changes = (
        changes_with_previous.filter("previous IS NULL")
        .selectExpr(*common_columns)
        .join(snapshot, "harvest_id", "left")
    )

    break_type_rules = {
        "insert_over_live_row": "old IS NULL",
        "change_of_missing_row": "state IS NULL",
    }
    diff_count_sql = " + ".join(
        f"if(old.{name} <=> state.{name}, 0, 1)" for name in VALUE_COLUMNS
    )
    return (
        subsequent_changes.unionByName(first_changes)
        .filter("old IS DISTINCT FROM state")
        .withColumn(
            "break_type", first_matching_rule(break_type_rules, "image_mismatch")
        )
        .withColumn(
            "differing_columns",
            F.expr(f"if(break_type = 'image_mismatch', {diff_count_sql}, NULL)"),
        )
        .drop("old", "state")
    )
