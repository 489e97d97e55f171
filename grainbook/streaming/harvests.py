"""Streaming audit, validation and replication of harvest changes, replacing the database's in-transaction logic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainbook.functions.checks import first_matching_rule
from grainbook.functions.units import stored_yield
from grainbook.operators.frames import run_concurrently
from grainbook.operators.joins import lookup
from grainbook.plans.audit.entries import build_audit_entries
from grainbook.plans.migration.catch_up import get_latest_changes
from grainbook.plans.migration.screening import declared_faults
from grainbook.sources.feeds import StreamOptions, process_stream, stream_table
from grainbook.sources.schemas import (
    CROP_TYPES,
    FARM_FIELDS,
    HARVEST_CHANGES,
    HARVESTS,
    VALUE_COLUMNS,
)
from grainbook.sources.store import TableStore
from grainbook.sources.tables import Source, read_tables


def harvest_audit_stream(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Replace the audit trigger: append every change to ``harvest_audit_log`` exactly once, including plain deletes."""
    audit_log = TableStore(spark, target)["harvest_audit_log"]
    changes = stream_table(spark, source, HARVEST_CHANGES, pace)
    process_stream(
        changes,
        audit_log,
        lambda batch, batch_label: audit_log.append(
            build_audit_entries(audit_log.first_deliveries(batch)), batch_label
        ),
        pace,
    )
    return audit_log.read()


def replicate_harvests_stream(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert the latest state of every changed harvest into ``harvest_replica`` until cutover.

    Spark's state store holds each harvest's latest change, so the cost of a batch depends only on its size. Deletes
    are kept as tombstones, so an older change that arrives late can't restore a deleted harvest.
    """
    replica = TableStore(spark, target)["harvest_replica"]
    latest_states = get_latest_changes(
        stream_table(spark, source, HARVEST_CHANGES, pace)
    )
    process_stream(latest_states, replica, lambda batch, _: replica.upsert(batch), pace)
    return replica.read()


def validate_changes(
    changes: DataFrame, fields: DataFrame, crops: DataFrame
) -> DataFrame:
    """Validate each change's after-image, adding a ``verdict`` and its field's ``member_id``. Deletes are accepted."""
    after_images = changes.selectExpr(
        "*", *(f"new_{name} AS {name}" for name in VALUE_COLUMNS)
    )
    after_images = lookup(
        after_images,
        crops.selectExpr("crop_type_id", "true AS has_crop"),
        "crop_type_id",
    )
    after_images = lookup(
        after_images,
        fields.selectExpr("field_id", "member_id", "true AS has_field"),
        "field_id",
    )
    rejection_rules = {
        **declared_faults(HARVESTS),
        "overflow": stored_yield().isNull(),
        "no_field": "has_field IS NULL",
        "no_crop": "has_crop IS NULL",
    }
    verdict = F.when(F.expr("field_id IS NULL"), "accepted").otherwise(
        first_matching_rule(rejection_rules, "accepted")
    )
    return after_images.select(*changes.columns, "member_id", verdict.alias("verdict"))


def harvest_integrity_stream(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Replace the database's constraints: route each change to ``accepted_changes`` or its quarantine table.

    Each batch is validated against the current fields and crops. Verdicts are persisted before routing, so a
    redelivered change can't get a conflicting verdict. Returns the verdicts of changes that have an after-image.
    """
    store = TableStore(spark, target)
    verdict_log = store["change_verdicts"]
    accepted_table = store["accepted_changes"]
    quarantine_table = store.quarantine("accepted_changes")

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        parent_tables = read_tables(spark, source, FARM_FIELDS, CROP_TYPES)
        validated = verdict_log.append(
            validate_changes(verdict_log.first_deliveries(batch), *parent_tables),
            batch_label,
        )
        run_concurrently(
            spark,
            lambda: accepted_table.append(
                validated.filter("verdict = 'accepted'").drop("verdict"), batch_label
            ),
            lambda: quarantine_table.append(
                validated.filter("verdict != 'accepted'"), batch_label
            ),
        )

    process_stream(
        stream_table(spark, source, HARVEST_CHANGES, pace),
        verdict_log,
        process_batch,
        pace,
    )
    return (
        verdict_log.read()
        .filter("new_field_id IS NOT NULL")
        .select("change_id", "harvest_id", "member_id", "verdict")
    )
