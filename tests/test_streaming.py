"""Streaming jobs produce the same final tables regardless of batching, event order, redelivery or restarts."""

import os
import threading
import time
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from grainbook.jobs import JOBS
from grainbook.sources.feeds import StreamOptions
from grainbook.sources.store import TableStore
from grainbook.streaming.activity import change_activity_stream
from grainbook.streaming.harvests import (
    harvest_audit_stream,
    harvest_integrity_stream,
    replicate_harvests_stream,
)
from grainbook.streaming.members import member_audit_stream
from grainbook.streaming.prices import latest_prices_stream
from grainbook.streaming.productivity import field_productivity_stream
from grainbook.streaming.sessions import edit_sessions_stream
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import assert_matches_sql, collect_tuples
from tests.support.meters import measure_rows_read
from tests.support.sources import (
    make_account,
    make_change,
    crop,
    make_field,
    make_harvest,
    load,
    quote,
    update,
)
from tests.support.statements import STATEMENTS
from tests.support.stops import run_with_injected_failures

FEEDS = {
    "harvest_audit_stream": "harvest_changes",
    "replicate_harvests_stream": "harvest_changes",
    "harvest_integrity_stream": "harvest_changes",
    "field_productivity_stream": "harvest_changes",
    "change_activity_stream": "harvest_changes",
    "edit_sessions_stream": "harvest_changes",
    "member_audit_stream": "member_updates",
    "sync_member_accounts": "member_updates",
    "latest_prices_stream": "commodity_prices",
}


@pytest.mark.parametrize("name", FEEDS)
def test_out_of_order_batches_with_failures_match_reference_sql(
    spark, source, target, name
):
    tables = make_edge_case_tables(seed=1)
    feed = tables.pop(FEEDS[name])
    source.add(**tables).add(**{FEEDS[name]: feed[2::4]})
    JOBS[name](spark, source.path, target)

    source.add(**{FEEDS[name]: feed[0::4]})
    run_with_injected_failures(lambda: JOBS[name](spark, source.path, target))

    source.add(**{FEEDS[name]: feed[3::4] + feed[:20]}).add(**{FEEDS[name]: feed[1::4]})
    result = JOBS[name](
        spark, source.path, target, pace=StreamOptions(files_per_batch=1)
    )
    deduplicated_sql = STATEMENTS[name].replace(
        "FROM commodity_prices", "FROM (SELECT DISTINCT * FROM commodity_prices)"
    )
    assert_matches_sql(result, source.path, deduplicated_sql)


@pytest.mark.parametrize("update_id", [200_000, 50_001])
def test_single_new_or_late_update_avoids_full_history_scan(
    spark, source, target, update_id
):
    source.add(member_updates=[update(2 * n, 1 + n % 5000) for n in range(50_000)])
    member_audit_stream(spark, source.path, target)
    source.add(member_updates=[update(update_id, 77, status="Retired")])
    assert (
        0
        < measure_rows_read(
            spark, lambda: member_audit_stream(spark, source.path, target)
        )
        < 1000
    )
    assert_matches_sql(
        TableStore(spark, target)["member_audit_log"].read(),
        source.path,
        STATEMENTS["member_audit_stream"],
    )


def test_late_change_merges_two_sessions(spark, source, target):
    def make_edit(change_id: int, time_of_day: str) -> dict:
        return make_change(
            change_id, 7, new=load(), changed_at=f"2025-01-05 {time_of_day}"
        )

    source.add(
        harvest_changes=[
            make_edit(1, "08:00"),
            make_edit(3, "09:00"),
            make_edit(4, "09:30:00.000001"),
        ]
    )
    assert edit_sessions_stream(spark, source.path, target).count() == 3
    source.add(harvest_changes=[make_edit(2, "08:30")])
    sessions = edit_sessions_stream(spark, source.path, target)
    assert collect_tuples(
        sessions, "hour(session_start)", "change_count", "harvest_count"
    ) == [(8, 3, 1), (9, 1, 1)]


def test_late_delete_retracts_audit_entry_of_subsequent_delete(spark, source, target):
    source.add(member_updates=[update(1, 5), update(3, 5, is_deleted=True)])
    assert collect_tuples(
        member_audit_stream(spark, source.path, target), "update_id"
    ) == [(1,), (3,)]
    source.add(member_updates=[update(2, 5, is_deleted=True)])
    entries = member_audit_stream(spark, source.path, target)
    assert collect_tuples(entries, "update_id", "change_type") == [
        (1, "INSERT"),
        (2, "DELETE"),
    ]


def test_delete_reverts_last_harvest_date_and_stale_update_is_ignored(
    spark, source, target
):
    source.add(
        member_accounts=[make_account(1)],
        farm_fields=[make_field(1)],
        harvests=[
            make_harvest(1, harvest_date="2023-07-01", quantity=40),
            make_harvest(2, harvest_date="2024-07-01"),
        ],
        harvest_changes=[make_change(9, 2)],
    )
    field_productivity_stream(spark, source.path, target)
    replicate_harvests_stream(spark, source.path, target)
    source.add(harvest_changes=[make_change(8, 2, new=load(quantity=500))])
    assert collect_tuples(field_productivity_stream(spark, source.path, target)) == [
        (1, 40, 4.0, 1, date(2023, 7, 1))
    ]
    assert collect_tuples(
        replicate_harvests_stream(spark, source.path, target),
        "last_change_id",
        "is_deleted",
    ) == [(9, True)]


def test_late_quote_replaces_only_previous_price(spark, source, target):
    source.add(
        commodity_prices=[quote(1, 1, "2024-01-01", 4), quote(2, 1, "2024-01-05", 6)]
    )
    latest_prices_stream(spark, source.path, target)
    source.add(commodity_prices=[quote(3, 1, "2024-01-03", "5.5")])
    latest_prices = latest_prices_stream(spark, source.path, target)
    assert collect_tuples(
        latest_prices, "price_id", "day(previous_date)", "price_change"
    ) == [(2, 3, Decimal("0.5"))]


def test_changes_over_one_hour_late_are_written_to_late_changes_once(
    spark, source, target
):
    on_time = make_change(1, 1, captured_at="2025-01-05 01:00:00.000999")
    late = make_change(2, 1, captured_at="2025-01-05 01:00:00.001")
    source.add(harvest_changes=[on_time, late]).add(harvest_changes=[late])
    hourly_activity = change_activity_stream(
        spark, source.path, target, pace=StreamOptions(files_per_batch=1)
    )
    assert collect_tuples(hourly_activity) == [
        (datetime(2025, 1, 5), 0, 0, 2, 1, 3_600_001)
    ]
    assert collect_tuples(
        TableStore(spark, target)["late_changes"].read(), "change_id"
    ) == [(2,)]


def test_redelivered_change_stays_quarantined_after_missing_field_arrives(
    spark, source, target
):
    orphan_change = make_change(1, 1, new=load(field_id=2))
    source.add(
        crop_types=[crop(1)],
        farm_fields=[make_field(1)],
        harvest_changes=[orphan_change, make_change(2, 1, old=load())],
    )
    harvest_integrity_stream(spark, source.path, target)
    source.add(
        farm_fields=[make_field(2)],
        harvest_changes=[orphan_change, make_change(3, 1, new=load(field_id=2))],
    )
    run_with_injected_failures(
        lambda: harvest_integrity_stream(spark, source.path, target)
    )
    store = TableStore(spark, target)
    assert collect_tuples(store["accepted_changes"].read(), "change_id") == [(2,), (3,)]
    assert collect_tuples(
        store.quarantine("accepted_changes").read(), "change_id", "verdict"
    ) == [(1, "no_field")]


def test_stream_handles_empty_feed_and_file_with_old_mtime(spark, source, target):
    feed_dir = Path(source.path) / "harvest_changes.parquet"
    (feed_dir / "0000.parquet").unlink()
    assert collect_tuples(replicate_harvests_stream(spark, source.path, target)) == []
    replicate_harvests_stream(
        spark, source.add(harvest_changes=[make_change(2, 2)]).path, target
    )
    source.add(harvest_changes=[make_change(1, 1)])
    os.utime(feed_dir / "0001.parquet", (10**9, 10**9))
    assert collect_tuples(
        replicate_harvests_stream(spark, source.path, target), "harvest_id"
    ) == [(1,), (2,)]


def test_processing_time_trigger_ingests_new_files_until_stopped(spark, source, target):
    def wait_for_entries(expected_count: int) -> None:
        audit_log = TableStore(spark, target)["harvest_audit_log"]
        deadline = time.monotonic() + 120
        while not (audit_log.exists() and audit_log.read().count() == expected_count):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    source.add(harvest_changes=[make_change(1, 1, new=load())])
    job_thread = threading.Thread(
        target=lambda: harvest_audit_stream(
            spark, source.path, target, pace=StreamOptions("1 second")
        )
    )
    job_thread.start()
    try:
        wait_for_entries(1)
        source.add(harvest_changes=[make_change(2, 1, old=load())])
        wait_for_entries(2)
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
