"""Migrate and report on the legacy audit log, whose row images are JSON strings that may be malformed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainbook.functions.checks import first_matching_rule
from grainbook.functions.images import json_key, with_parsed_image
from grainbook.functions.times import format_timestamp
from grainbook.functions.units import bushels
from grainbook.operators.frames import summarize
from grainbook.operators.joins import materialize_for_join
from grainbook.sources.schemas import (
    HARVEST_VALUES,
    LEGACY_AUDIT_LOG,
    TIME,
    VALUE_COLUMNS,
    ColumnSpec,
)
from grainbook.sources.store import TableStore
from grainbook.sources.tables import Source, read_table

SIDES = ("old", "new")
_IS_BROKEN = "(old_state = 'broken' OR new_state = 'broken')"


def parse_audit_entries(audit_log: DataFrame) -> DataFrame:
    """Parse the JSON images into ``old`` and ``new`` structs, and add a parse state for each: absent, broken or ok."""
    for side in SIDES:
        parse_state = first_matching_rule(
            {"absent": f"{side}_value IS NULL", "broken": f"{side} IS NULL"}, "ok"
        )
        audit_log = with_parsed_image(audit_log, side).withColumn(
            f"{side}_state", parse_state
        )
    return audit_log


def migrate_audit_log(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Parse the legacy log's JSON images into typed columns and overwrite ``audit_history``.

    All columns of a malformed image are null, even if it can be partially parsed. Entries with a malformed image are
    also quarantined with their raw JSON.
    """
    audit_log = read_table(spark, source, LEGACY_AUDIT_LOG)
    store = TableStore(spark, target)
    history = store["audit_history"].replace(
        parse_audit_entries(audit_log).selectExpr(
            *audit_log.drop("old_value", "new_value").columns,
            "old_state",
            "new_state",
            *(
                f"{side}.{name} AS {side}_{name}"
                for side in SIDES
                for name in VALUE_COLUMNS
            ),
        )
    )
    malformed = materialize_for_join(
        history.filter(_IS_BROKEN).select("audit_id", "old_state", "new_state")
    )
    store.quarantine("audit_history").replace(audit_log.join(malformed, "audit_id"))
    return history


def _as_text(side: str, column: ColumnSpec) -> Column:
    field_path = f"{side}.{column.name}"
    return (
        format_timestamp(field_path)
        if column.type == TIME
        else F.expr(f"CAST({field_path} AS string)")
    ).alias(f"{side}_text")


def audit_column_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Explode the logged updates into one row per changed column, with the user and time of the change.

    Values are compared in their parsed types, so 12.5 equals 12.50. Entries without two valid images are excluded.
    """
    audit_log = read_table(spark, source, LEGACY_AUDIT_LOG).dropna(
        subset=["old_value", "new_value"]
    )
    column_diffs = [
        F.struct(
            F.expr(f"'{json_key(column.name)}' AS attribute"),
            F.expr(f"old.{column.name} IS DISTINCT FROM new.{column.name} AS differs"),
            *(_as_text(side, column) for side in SIDES),
        )
        for column in HARVEST_VALUES
    ]
    return (
        parse_audit_entries(audit_log)
        .filter(f"NOT {_IS_BROKEN}")
        .select("*", F.inline(F.array(*column_diffs)))
        .filter("differs")
        .select(
            "audit_id",
            "attribute",
            "harvest_id",
            "changed_by",
            "change_date",
            "old_text",
            "new_text",
        )
    )


def audit_compliance_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Aggregate the legacy log by month and user for the regulator, and overwrite ``audit_compliance_report``.

    ``net_bushels`` is the net change to the reported harvest. Entries with a malformed image are excluded from that
    total and counted as ``unreadable``.
    """
    entries = parse_audit_entries(
        read_table(spark, source, LEGACY_AUDIT_LOG)
    ).withColumns(
        {
            f"{side}_bushels": F.zeroifnull(
                bushels(f"{side}.quantity", f"{side}.unit_type")
            )
            for side in SIDES
        }
    )
    report = summarize(
        entries,
        ["trunc(CAST(change_date AS date), 'month') AS month_start", "changed_by"],
        "count(*) AS entry_count",
        "count_if(change_type = 'INSERT') AS inserts",
        "count_if(change_type = 'UPDATE') AS updates",
        "count_if(change_type = 'DELETE') AS deletes",
        "count(DISTINCT harvest_id) AS harvest_count",
        f"count_if({_IS_BROKEN}) AS unreadable",
        f"CAST(sum(if({_IS_BROKEN}, 0, new_bushels - old_bushels)) AS decimal(22,2)) AS net_bushels",
    )
    return TableStore(spark, target)["audit_compliance_report"].replace(report)
