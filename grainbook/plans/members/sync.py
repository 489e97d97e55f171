"""Merge the nightly member extracts into the accounts table."""

from pyspark.sql import DataFrame, SparkSession

from grainbook.operators.joins import prefilter_by_batch
from grainbook.operators.latest import latest_per_key
from grainbook.sources.feeds import StreamOptions, process_stream, stream_table
from grainbook.sources.schemas import MEMBER_ACCOUNTS, MEMBER_UPDATES
from grainbook.sources.store import TableStore
from grainbook.sources.tables import Source, read_table

# Nulls sort first in a struct: an undated version is the oldest, and on a tie any update supersedes the account row.
UPDATE_ORDER = "struct(modified_date, update_id)"


def get_latest_updates(
    updates: DataFrame, accounts: DataFrame, applied_updates: DataFrame | None
) -> DataFrame:
    """Return each member's latest update if it is newer than both the account row and any applied update.

    The result includes the member's ``created_date`` and ``origin``. These are carried forward from one applied
    update to the next, so they are preserved across a delete.
    """
    version_columns = [
        "member_id",
        f"{UPDATE_ORDER} AS standing",
        "created_date",
        "origin",
    ]
    versions = accounts.selectExpr(
        "*", "CAST(NULL AS bigint) AS update_id", "'updated' AS origin"
    ).selectExpr(*version_columns)
    if applied_updates is not None:
        versions = versions.unionByName(applied_updates.selectExpr(*version_columns))
    return (
        latest_per_key(
            updates.filter("member_id IS NOT NULL"), ["member_id"], UPDATE_ORDER
        )
        .join(
            latest_per_key(
                prefilter_by_batch(versions, updates, "member_id"),
                ["member_id"],
                "standing",
            ),
            "member_id",
            "left",
        )
        .filter(f"standing IS NULL OR {UPDATE_ORDER} > standing")
        .fillna({"origin": "inserted"})
        .drop("standing")
    )


def sync_member_accounts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Merge unprocessed extract files into ``member_accounts`` and return the accounts.

    If the target has no accounts table, it is initialized from the source. The version with the latest
    ``modified_date`` wins. Applied updates are logged, including deletes, so a late-arriving older update can't
    restore a deleted member. ``origin`` indicates whether an account was 'kept', 'updated' or 'inserted'.
    """
    store = TableStore(spark, target)
    accounts = store["member_accounts"]
    accounts.start_from(read_table(spark, source, MEMBER_ACCOUNTS))
    update_log = store["applied_member_updates"]

    def upsert_batch(updates: DataFrame, label: str) -> None:
        latest_updates = get_latest_updates(
            updates, accounts.read(), update_log.read() if update_log.exists() else None
        )
        logged_updates = update_log.append(latest_updates, label)
        accounts.upsert(
            logged_updates.select(*MEMBER_ACCOUNTS.names, "is_deleted"),
            delete_if="is_deleted",
            label=label,
        )

    process_stream(
        stream_table(spark, source, MEMBER_UPDATES, pace),
        update_log,
        upsert_batch,
        pace,
    )
    origins = update_log.read().select("member_id", "origin").distinct()
    return accounts.read().join(origins, "member_id", "left").fillna({"origin": "kept"})
