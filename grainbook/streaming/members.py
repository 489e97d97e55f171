"""Build the member account audit log from a change feed that contains only after-images."""

from pyspark.sql import DataFrame, SparkSession

from grainbook.operators.frames import summarize
from grainbook.operators.joins import lookup, materialize_for_join
from grainbook.operators.latest import latest_per_key
from grainbook.operators.ordering import Ordering
from grainbook.operators.pruning import key_range_predicate
from grainbook.sources.feeds import StreamOptions, process_stream, stream_table
from grainbook.sources.schemas import ACCOUNT_COLUMNS, MEMBER_UPDATES
from grainbook.sources.scratch import materialize
from grainbook.sources.store import TableStore
from grainbook.sources.stored import KeyedTable, AppendOnlyTable
from grainbook.sources.tables import Source

_AUDIT_ENTRY_COLUMNS = [
    "update_id",
    "member_id",
    "change_type",
    "previous_update_id",
    "old_status",
    "new_status",
    "changed_columns",
]


def with_audit_entries(updates: DataFrame) -> DataFrame:
    """Add audit columns to deduplicated updates by comparing each with the member's previous update.

    ``change_type`` is null when an update deletes a member that doesn't exist.
    """
    state_expr = (
        f"if(is_deleted, NULL, struct(update_id, {', '.join(ACCOUNT_COLUMNS)}))"
    )
    diff_exprs = ", ".join(
        f"if(live.{name} <=> {name}, NULL, '{name}')" for name in ACCOUNT_COLUMNS
    )
    return (
        Ordering.of(updates, "update_id")
        .with_previous(updates, ["member_id"], state_expr, "live")
        .selectExpr(
            *updates.columns,
            "if(live IS NULL, if(is_deleted, NULL, 'INSERT'), if(is_deleted, 'DELETE', 'UPDATE')) AS change_type",
            "live.update_id AS previous_update_id",
            "live.status AS old_status",
            "if(is_deleted, NULL, status) AS new_status",
            f"if(live IS NULL OR is_deleted, NULL, concat_ws(',', {diff_exprs})) AS changed_columns",
        )
    )


def _get_earlier_updates(
    updates: DataFrame, latest_table: KeyedTable, history_table: AppendOnlyTable
) -> DataFrame:
    """Return each batch member's latest stored update, or their full history if they have late or redelivered updates.

    Both tables are written sorted by member, so reads are pruned to the pages around these members.
    """
    batch_members = materialize_for_join(
        summarize(updates, ["member_id"], "min(update_id) AS earliest_id")
    )
    latest_updates = materialize(
        latest_table.read_or_empty(
            updates, key_range_predicate(updates, "member_id")
        ).join(batch_members, "member_id")
    )
    late_members = latest_updates.filter("update_id >= earliest_id").select("member_id")
    histories = lookup(
        history_table.read_or_empty(
            updates, key_range_predicate(late_members, "member_id")
        ),
        late_members,
        "member_id",
        "inner",
    )
    return materialize(
        histories.unionByName(
            latest_updates.filter("update_id < earliest_id").drop("earliest_id")
        )
    )


def _get_affected_updates(
    known_updates: DataFrame, new_updates: DataFrame
) -> DataFrame:
    """Return each member's updates from ``earliest_new_id`` onward, plus the preceding update as a diff baseline."""
    affected_members = materialize_for_join(
        summarize(new_updates, ["member_id"], "min(update_id) AS earliest_new_id")
    )
    histories = lookup(known_updates, affected_members, "member_id", "inner")
    last_unaffected = latest_per_key(
        histories.filter("update_id < earliest_new_id"), ["member_id"], "update_id"
    )
    return materialize(
        histories.filter("update_id >= earliest_new_id").unionByName(last_unaffected)
    )


def member_audit_stream(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain ``member_audit_log``: record each update as an insert, update or delete, with its changed columns.

    Updates are ordered by id, not by arrival. A late update changes the baseline of the next one, so the job stores
    the update history and recomputes a member's entries from their earliest new update onward.
    """
    store = TableStore(spark, target)
    audit_log = store["member_audit_log"]
    history_table = store["member_audit_updates"]
    latest_table = store["member_audit_latest"]

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        updates = batch.filter("member_id IS NOT NULL").select(
            "update_id", "member_id", "is_deleted", *ACCOUNT_COLUMNS
        )
        updates = materialize(updates.dropDuplicates(["update_id"]))
        earlier_updates = _get_earlier_updates(updates, latest_table, history_table)
        new_updates = history_table.append(
            updates.join(earlier_updates, "update_id", "left_anti").orderBy(
                *history_table.key
            ),
            batch_label,
        )
        # After a restart, the new updates may also appear in earlier_updates.
        affected_updates = _get_affected_updates(
            earlier_updates.join(new_updates, "update_id", "left_anti").unionByName(
                new_updates
            ),
            new_updates,
        )
        entries = with_audit_entries(affected_updates).filter(
            "update_id >= earliest_new_id"
        )
        audit_log.upsert(
            entries.selectExpr(*_AUDIT_ENTRY_COLUMNS, "change_type IS NULL AS is_void"),
            delete_if="is_void",
            label=batch_label,
        )
        latest_updates = latest_per_key(
            affected_updates.select(*updates.columns), latest_table.key, "update_id"
        )
        latest_table.upsert(
            latest_updates.orderBy(*latest_table.key), label=batch_label
        )

    process_stream(
        stream_table(spark, source, MEMBER_UPDATES, pace),
        audit_log,
        process_batch,
        pace,
    )
    return audit_log.read()
