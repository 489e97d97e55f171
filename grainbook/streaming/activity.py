"""Monitor the volume and lag of the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainbook.functions.images import change_type
from grainbook.functions.times import truncate_to_hour, seconds_between
from grainbook.operators.frames import run_concurrently, summarize
from grainbook.sources.feeds import StreamOptions, process_stream, stream_table
from grainbook.sources.schemas import HARVEST_CHANGES
from grainbook.sources.store import TableStore
from grainbook.sources.tables import Source

_IS_LATE = "lag_ms > 3600000"
_COUNT_CONDITIONS = {
    "inserts": "change_type = 'INSERT'",
    "updates": "change_type = 'UPDATE'",
    "deletes": "change_type = 'DELETE'",
    "late_changes": _IS_LATE,
}


def _to_activity_events(changes_df: DataFrame) -> DataFrame:
    return changes_df.select(
        "change_id",
        "harvest_id",
        "changed_at",
        truncate_to_hour("changed_at").alias("window_start"),
        change_type().alias("change_type"),
        F.floor(seconds_between("changed_at", "captured_at") * 1000)
        .cast("bigint")
        .alias("lag_ms"),
    )


def change_activity_stream(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain ``change_activity``: hourly counts by change type and the feed's maximum capture lag.

    Changes with a lag of more than an hour are also appended to ``late_changes``. Each change is counted once, in its
    event-time hour, however late it arrives: every micro-batch merges its new changes into the stored hourly metrics.
    """
    store = TableStore(spark, target)
    activity_table = store["change_activity"]
    processed_table = store["change_activity_changes"]
    late_table = store["late_changes"]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_events_df = processed_table.append(
            _to_activity_events(processed_table.first_deliveries(batch_df)), label
        )
        count_exprs = (
            f"count_if({condition}) AS {name}"
            for name, condition in _COUNT_CONDITIONS.items()
        )
        batch_metrics_df = summarize(
            new_events_df, ["window_start"], *count_exprs, "max(lag_ms) AS max_lag_ms"
        )
        existing_df = activity_table.read_or_empty(batch_metrics_df).join(
            batch_metrics_df, "window_start", "left_semi"
        )
        sum_exprs = (f"sum({name}) AS {name}" for name in _COUNT_CONDITIONS)
        merged_df = summarize(
            existing_df.unionByName(batch_metrics_df),
            ["window_start"],
            *sum_exprs,
            "max(max_lag_ms) AS max_lag_ms",
        )
        run_concurrently(
            spark,
            lambda: activity_table.upsert(merged_df, label=label),
            lambda: late_table.append(new_events_df.filter(_IS_LATE), label),
        )

    process_stream(
        stream_table(spark, source, HARVEST_CHANGES, pace),
        activity_table,
        process_batch,
        pace,
    )
    return activity_table.read()
