"""Incrementally maintain field productivity as harvests are added, corrected, moved and deleted.

A field's metrics are aggregated from a log of deltas per field and day. Each change retracts the harvest's last known
state and adds its new state. The daily granularity lets the last harvest date move back after a delete, without
rescanning the field's other harvests. States and deltas are written sorted by key, so a batch reads only the pages
around its own harvests and fields.
"""

from pyspark.sql import DataFrame, SparkSession

from grainbook.functions.units import bushels
from grainbook.operators.frames import run_concurrently, summarize, union_all
from grainbook.operators.joins import lookup
from grainbook.operators.pruning import key_range_predicate
from grainbook.plans.migration.catch_up import get_latest_changes, filter_newer_states
from grainbook.plans.production.productivity import owned_fields, with_productivity
from grainbook.sources.feeds import StreamOptions, process_stream, stream_table
from grainbook.sources.schemas import (
    FARM_FIELDS,
    HARVEST_CHANGES,
    HARVESTS,
    MEMBER_ACCOUNTS,
)
from grainbook.sources.scratch import materialize
from grainbook.sources.store import TableStore
from grainbook.sources.tables import Source, read_tables

_LOAD_STRUCT = "struct(field_id, harvest_date, quantity, unit_type)"
_FIELD_COLUMNS = ("field_id", "member_id", "acreage")


def _compute_deltas(added: DataFrame, *removed: DataFrame) -> DataFrame:
    """Compute the net change per field and day from added and removed ``load`` structs, which may be null."""
    signed_loads = [
        added.selectExpr("load.*", "1 AS sign"),
        *(df.selectExpr("load.*", "-1 AS sign") for df in removed),
    ]
    return summarize(
        union_all(signed_loads)
        .filter("field_id IS NOT NULL")
        .withColumn("bushels", bushels()),
        ["field_id", "harvest_date"],
        "CAST(sum(if(sign > 0, bushels, -bushels)) AS decimal(22,2)) AS bushels",
        "sum(sign) AS loads",
        "sum(if(quantity IS NULL, 0, sign)) AS weighed_loads",
    )


def _aggregate_field_totals(deltas: DataFrame) -> DataFrame:
    sum_exprs = (
        f"sum({name}) AS {name}" for name in ("bushels", "loads", "weighed_loads")
    )
    return summarize(
        summarize(deltas, ["field_id", "harvest_date"], *sum_exprs),
        ["field_id"],
        "CAST(if(sum(weighed_loads) > 0, sum(bushels), NULL) AS decimal(22,2)) AS total_yield",
        "sum(loads) AS harvest_count",
        "max(harvest_date) FILTER (WHERE loads > 0) AS last_harvest_date",
    )


def field_productivity_stream(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Initialize ``field_productivity`` from the harvest snapshot, then upsert the fields affected by each batch.

    The feed's before-images are unreliable because changes can be lost. A harvest's previous state is read from the
    job's own state table instead, which is initialized from the snapshot.
    """
    harvests, fields, members = read_tables(
        spark, source, HARVESTS, FARM_FIELDS, MEMBER_ACCOUNTS
    )
    store = TableStore(spark, target)
    productivity_table = store["field_productivity"]
    deltas_table = store["field_productivity_movements"]
    state_table = store["field_productivity_harvests"]

    def compute_productivity(
        selected_fields: DataFrame, owners: DataFrame, field_deltas: DataFrame
    ) -> DataFrame:
        field_acreage = owned_fields(selected_fields, owners).select(
            "field_id", "acreage"
        )
        return with_productivity(
            field_acreage, _aggregate_field_totals(field_deltas)
        ).drop("acreage")

    if not productivity_table.exists():
        snapshot = harvests.selectExpr(
            "harvest_id",
            "CAST(NULL AS bigint) AS last_change_id",
            f"{_LOAD_STRUCT} AS load",
        )
        run_concurrently(
            spark,
            lambda: state_table.start_from(snapshot.orderBy("harvest_id")),
            lambda: deltas_table.start_from(
                _compute_deltas(snapshot).orderBy("field_id")
            ),
        )
        productivity_table.start_from(
            compute_productivity(fields, members, deltas_table.read())
        )

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        latest_states = materialize(
            get_latest_changes(batch).selectExpr(
                "harvest_id", "last_change_id", f"{_LOAD_STRUCT} AS load"
            )
        )
        newer_states = materialize(
            filter_newer_states(
                latest_states,
                state_table.read(key_range_predicate(latest_states, "harvest_id")),
            )
        )
        new_deltas = deltas_table.append(
            _compute_deltas(newer_states, newer_states.select("before.load")).orderBy(
                "field_id"
            ),
            batch_label,
        )
        field_predicate = key_range_predicate(new_deltas, "field_id")
        affected_fields = materialize(
            fields.filter(field_predicate)
            .join(new_deltas, "field_id", "left_semi")
            .select(*_FIELD_COLUMNS)
        )
        field_deltas = lookup(
            deltas_table.read(field_predicate),
            affected_fields.select("field_id"),
            "field_id",
            "inner",
        )
        owners = members.filter(key_range_predicate(affected_fields, "member_id"))
        productivity_table.upsert(
            compute_productivity(affected_fields, owners, field_deltas),
            label=batch_label,
        )
        state_table.upsert(
            newer_states.drop("before").orderBy("harvest_id"), label=batch_label
        )

    process_stream(
        stream_table(spark, source, HARVEST_CHANGES, pace),
        productivity_table,
        process_batch,
        pace,
    )
    return productivity_table.read()
