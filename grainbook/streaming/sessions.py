"""Sessionize each user's changes so that auditors can spot bulk edits.

Time is split into buckets the size of the session gap, so a user's changes within one bucket always belong to the
same session. Sessions are built by merging buckets rather than individual changes, so a window partitioned by user
processes at most 48 rows per day, regardless of the number of changes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainbook.functions.times import epoch_seconds
from grainbook.operators.frames import summarize
from grainbook.operators.joins import lookup
from grainbook.sources.feeds import StreamOptions, process_stream, stream_table
from grainbook.sources.schemas import HARVEST_CHANGES
from grainbook.sources.scratch import materialize
from grainbook.sources.store import TableStore
from grainbook.sources.stored import KeyedTable
from grainbook.sources.tables import Source

SESSION_GAP_MINUTES = 30

_SESSION_GAP = f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"
_SESSION_KEY = ["changed_by", "session_start", "session_end"]
_USER_BUCKET_KEY = ["changed_by", "slot"]


def _time_bucket(timestamp_col: str) -> Column:
    return F.floor(epoch_seconds(timestamp_col) / (60 * SESSION_GAP_MINUTES)).cast(
        "bigint"
    )


def _get_affected_buckets(
    new_changes: DataFrame, sessions_table: KeyedTable
) -> DataFrame:
    """Merge new changes with stored sessions and return one row per time bucket of each session with a new change."""
    intervals = summarize(
        new_changes,
        _USER_BUCKET_KEY,
        "min(changed_at) AS session_start",
        "max(changed_at) AS session_end",
    )
    is_merge_candidate = (
        F.col("session_end")
        >= new_changes.selectExpr(f"min(changed_at) - {_SESSION_GAP}").scalar()
    )
    stored_sessions = (
        sessions_table.read_or_empty(intervals)
        .filter(is_merge_candidate)
        .selectExpr(*_SESSION_KEY, "false AS is_fresh")
    )
    intervals = intervals.selectExpr(*_SESSION_KEY, "true AS is_fresh").unionByName(
        stored_sessions
    )
    window_spec = "PARTITION BY changed_by ORDER BY session_start, is_fresh"
    previous_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged_intervals = intervals.selectExpr(
        "*", f"session_start > {previous_end} + {_SESSION_GAP} AS follows_pause"
    )
    merged_sessions = summarize(
        flagged_intervals.selectExpr(
            "*", f"count_if(follows_pause) OVER ({window_spec}) AS chain"
        ),
        ["changed_by", "chain"],
        "min(session_start) AS session_start",
        "max(session_end) AS session_end",
        "any(is_fresh) AS is_touched",
    )
    buckets = F.explode(
        F.sequence(_time_bucket("session_start"), _time_bucket("session_end"))
    )
    return merged_sessions.filter("is_touched").select(
        *_SESSION_KEY, buckets.alias("slot")
    )


def edit_sessions_stream(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain ``edit_sessions``: each user's changes, split into sessions at gaps of more than 30 minutes.

    Sessions are never finalized. A late change may extend one session or merge two, so each batch re-aggregates the
    affected sessions and replaces the stored sessions they overlap.
    """
    store = TableStore(spark, target)
    sessions_table = store["edit_sessions"]
    history_table = store["edit_sessions_changes"]

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        edits = history_table.first_deliveries(batch).selectExpr(
            "change_id",
            "harvest_id",
            "changed_by",
            "changed_at",
            "new_field_id IS NULL AS is_delete",
        )
        new_changes = history_table.append(
            edits.withColumn("slot", _time_bucket("changed_at")), batch_label
        )
        affected_buckets = materialize(
            _get_affected_buckets(new_changes, sessions_table)
        )
        min_bucket, max_bucket = affected_buckets.agg(
            F.min("slot"), F.max("slot")
        ).first()
        updated_sessions = summarize(
            lookup(
                history_table.read().filter(
                    F.col("slot").between(min_bucket, max_bucket)
                ),
                affected_buckets,
                _USER_BUCKET_KEY,
                "inner",
            ),
            _SESSION_KEY,
            "count(*) AS change_count",
            "count(DISTINCT harvest_id) AS harvest_count",
            "count_if(is_delete) AS delete_count",
        )
        stored_sessions = sessions_table.read_or_empty(updated_sessions).withColumn(
            "slot", _time_bucket("session_start")
        )
        sessions_table.exchange(
            stored_sessions.join(affected_buckets, _USER_BUCKET_KEY, "left_semi"),
            updated_sessions,
            batch_label,
        )

    process_stream(
        stream_table(spark, source, HARVEST_CHANGES, pace),
        sessions_table,
        process_batch,
        pace,
    )
    return sessions_table.read()
