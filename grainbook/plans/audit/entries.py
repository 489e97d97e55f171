"""Write the audit log of harvest changes, from the change feed or a snapshot diff."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainbook.functions.checks import first_matching_rule
from grainbook.functions.images import change_type, change_feed_image, image_json
from grainbook.functions.units import bushels
from grainbook.operators.joins import lookup
from grainbook.plans.reconciliation.pairing import join_source_and_target
from grainbook.sources.schemas import HARVEST_CHANGES, HARVESTS, MIGRATED_HARVESTS
from grainbook.sources.store import TableStore
from grainbook.sources.tables import Source, read_table, read_tables


def _audit_image_json(side: str) -> Column:
    return image_json(side, bushels(f"{side}.quantity", f"{side}.unit_type")).alias(
        f"{side}_value"
    )


def build_audit_entries(changes: DataFrame) -> DataFrame:
    """Build one audit entry per change, with the before and after images and their yields serialized as JSON."""
    with_images = changes.withColumns(
        {"old": change_feed_image("old"), "new": change_feed_image("new")}
    )
    return with_images.select(
        "change_id",
        "harvest_id",
        change_type().alias("change_type"),
        "changed_by",
        F.col("changed_at").alias("change_date"),
        _audit_image_json("old"),
        _audit_image_json("new"),
    )


def with_trigger_fired(changes: DataFrame) -> DataFrame:
    """Add ``trigger_fired``: the audit trigger only fires for statements that insert or update at least one harvest.

    Only deletes need a statement lookup, and each bulk statement is deduplicated to one row before the join.
    """
    upserts = changes.filter("new_field_id IS NOT NULL").selectExpr(
        "*", "true AS trigger_fired"
    )
    upsert_statements = upserts.select("statement_id", "trigger_fired").distinct()
    deletes = lookup(
        changes.filter("new_field_id IS NULL"), upsert_statements, "statement_id"
    )
    return upserts.unionByName(deletes.fillna({"trigger_fired": False}))


def harvest_audit(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Log the change feed using the audit trigger's semantics, and return its entries in ``harvest_audit_log``.

    Like the trigger, this logs no-op updates and skips delete-only statements, which the streaming job does log.
    Existing log entries are left unchanged.
    """
    audited_changes = with_trigger_fired(
        read_table(spark, source, HARVEST_CHANGES)
    ).filter("trigger_fired")
    audit_log = TableStore(spark, target)["harvest_audit_log"]
    log_existed = audit_log.exists()
    new_entries = audit_log.append(
        build_audit_entries(audit_log.first_deliveries(audited_changes))
    )
    return (
        audit_log.read().join(audited_changes, "change_id", "left_semi")
        if log_existed
        else new_entries
    )


def harvest_snapshot_audit(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Derive audit entries without a change feed by diffing the source (before) and migrated (after) harvests.

    The entries are appended to ``snapshot_audit_log`` with the session user and current timestamp. The append is
    idempotent for a given ``run_id``.
    """
    joined = join_source_and_target(
        *read_tables(spark, source, HARVESTS, MIGRATED_HARVESTS)
    )
    differences = (
        joined.filter("source IS DISTINCT FROM target")
        .select("harvest_id", "source", "target")
        .distinct()
    )
    entries = differences.select(
        "harvest_id",
        first_matching_rule(
            {"INSERT": "source IS NULL", "DELETE": "target IS NULL"}, "UPDATE"
        ).alias("change_type"),
        F.session_user().alias("changed_by"),
        F.localtimestamp().alias("change_date"),
        image_json("source").alias("old_value"),
        image_json("target").alias("new_value"),
    )
    return (
        TableStore(spark, target)["snapshot_audit_log"]
        .append(entries, run_id)
        .drop("changed_by", "change_date")
    )
