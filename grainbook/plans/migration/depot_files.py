"""Load harvest CSV files from remote depots and record an outcome for every line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainbook.functions.checks import any_null, any_overlong, first_matching_rule
from grainbook.functions.delimited import split_line, strict_cast, unquote
from grainbook.operators.frames import run_concurrently, summarize
from grainbook.operators.joins import lookup, materialize_for_join, prefilter_by_batch
from grainbook.sources.feeds import StreamOptions, process_stream
from grainbook.sources.schemas import HARVEST_EXPORT_LINES, HARVESTS
from grainbook.sources.scratch import materialize
from grainbook.sources.store import TableStore
from grainbook.sources.tables import Source, read_table
from grainbook.sources.text_files import with_line_numbers, stream_lines

_LINEAGE_COLUMNS = ["line_id", "file_name", "line_no"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed harvest columns, with the first row-level validation error (or null) in ``fault``."""
    raw_columns = {name: f"{name}_text" for name in HARVESTS.names}
    rejection_rules = {
        "malformed": "cells IS NULL",
        "missing": any_null(raw_columns[name] for name in HARVESTS.required),
        "bad_value": " OR ".join(
            f"({raw} IS NOT NULL AND {name} IS NULL)"
            for name, raw in raw_columns.items()
        ),
        "too_long": any_overlong(HARVESTS),
    }
    return (
        lines.withColumn("cells", split_line("line_text", len(raw_columns)))
        .withColumns(
            {
                raw: unquote(f"cells[{index}]")
                for index, raw in enumerate(raw_columns.values())
            }
        )
        .withColumns(
            {
                column.name: strict_cast(raw_columns[column.name], column.type)
                for column in HARVESTS.columns
            }
        )
        .select(
            *lines.columns,
            *HARVESTS.names,
            first_matching_rule(rejection_rules).alias("fault"),
        )
    )


def _with_outcome(parsed: DataFrame, staged: DataFrame) -> DataFrame:
    """Add each line's ``outcome``: its validation error, 'duplicate' or 'loaded'.

    Among lines with the same harvest id, an already staged line takes precedence, then the lowest valid ``line_id``.
    """
    candidates = staged.selectExpr(
        "harvest_id", "line_id", "false AS is_new"
    ).unionByName(
        parsed.filter("fault IS NULL").selectExpr(
            "harvest_id", "line_id", "true AS is_new"
        )
    )
    by_harvest = summarize(
        candidates,
        ["harvest_id"],
        "min(struct(is_new, line_id)).line_id AS holder",
        "count(*) AS claims",
    )
    joined = lookup(
        parsed, materialize_for_join(by_harvest.filter("claims > 1")), "harvest_id"
    )
    return joined.withColumn(
        "outcome",
        F.expr("coalesce(fault, if(line_id != holder, 'duplicate', 'loaded'))"),
    )


def load_lines(lines: DataFrame, store: TableStore) -> DataFrame:
    """Stage or quarantine each unprocessed line, skipping headers, and return all outcomes recorded so far."""
    staging = store["staged_harvests"]
    quarantine = store.quarantine("staged_harvests")
    parsed = materialize(
        parse_lines(quarantine.unseen(staging.unseen(lines.filter("line_no > 1"))))
    )
    assessed = _with_outcome(
        parsed, prefilter_by_batch(staging.read_or_empty(parsed), parsed, "harvest_id")
    )
    run_concurrently(
        store.spark,
        lambda: staging.append(
            assessed.filter("outcome = 'loaded'").select(
                *_LINEAGE_COLUMNS, *HARVESTS.names
            )
        ),
        lambda: quarantine.append(
            assessed.filter("outcome != 'loaded'").select(
                *_LINEAGE_COLUMNS, "line_text", "outcome"
            )
        ),
    )
    loaded = staging.read().selectExpr(
        "line_id", "file_name", "'loaded' AS outcome", *HARVESTS.names
    )
    return loaded.unionByName(
        quarantine.read().select("line_id", "file_name", "outcome"),
        allowMissingColumns=True,
    )


def load_harvest_export(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the source table of depot file lines into ``staged_harvests`` and quarantine invalid lines.

    Lines are rejected as 'malformed', 'missing', 'bad_value', 'too_long' or 'duplicate'. Values aren't trimmed or
    inferred, and foreign keys aren't checked. A rerun skips lines that already have an outcome.
    """
    return load_lines(
        read_table(spark, source, HARVEST_EXPORT_LINES), TableStore(spark, target)
    )


def load_harvest_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load a directory of raw depot files using the same rules as ``load_harvest_export``.

    Unprocessed files are appended to the target's ``harvest_export_lines`` as numbered lines. The two jobs assign
    line ids independently, so only one of them may write to a given target.
    """
    store = TableStore(spark, target)
    stream_options = StreamOptions()
    raw_lines = store["harvest_export_lines"]

    def append_batch(batch: DataFrame, label: str) -> None:
        raw_lines.append(
            with_line_numbers(batch, after_id=raw_lines.highest("line_id") or 0), label
        )

    process_stream(
        stream_lines(spark, source, stream_options),
        raw_lines,
        append_batch,
        stream_options,
    )
    return load_lines(raw_lines.read(), store)
