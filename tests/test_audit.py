"""Test that audit tables are append-only and that malformed entries are preserved unchanged."""

from grainbook.plans.audit.entries import harvest_audit, harvest_snapshot_audit
from grainbook.plans.audit.legacy import migrate_audit_log
from grainbook.sources.store import TableStore
from grainbook.streaming.harvests import harvest_audit_stream
from tests.support.compare import collect_tuples
from tests.support.sources import make_change, make_harvest, load, make_log_entry
from tests.support.stops import run_with_injected_failures


def test_delete_is_logged_once_update_from_same_statement_arrives(
    spark, source, target
):
    source.add(
        harvest_changes=[
            make_change(1, 1, new=load()),
            make_change(2, 1, old=load()),
            make_change(4, 3, old=load()),
        ]
    )
    first_rows = collect_tuples(
        run_with_injected_failures(lambda: harvest_audit(spark, source.path, target))
    )
    assert [entry[0] for entry in first_rows] == [1]

    source.add(harvest_changes=[make_change(3, 2, load(), load(), statement_id=2)])
    second_rows = collect_tuples(harvest_audit(spark, source.path, target))
    assert second_rows[:1] == first_rows and [entry[2] for entry in second_rows] == [
        "INSERT",
        "DELETE",
        "UPDATE",
    ]

    stream_rows = collect_tuples(harvest_audit_stream(spark, source.path, target))
    assert stream_rows[:3] == second_rows and len(stream_rows) == 4
    assert collect_tuples(harvest_audit(spark, source.path, target)) == second_rows


def test_snapshot_entries_record_run_user_and_timestamp(spark, source, target):
    source.add(
        harvests=[make_harvest(1)], migrated_harvests=[make_harvest(1, grade_code="90")]
    )
    for run_id in ("monday", "monday", "tuesday"):
        assert collect_tuples(
            harvest_snapshot_audit(spark, source.path, target, run_id=run_id),
            "change_type",
        ) == [("UPDATE",)]
    log_df = TableStore(spark, target)["snapshot_audit_log"].read()
    assert collect_tuples(
        log_df, "changed_by = session_user() AND change_date <= localtimestamp()"
    ) == [(True,), (True,)]


def test_malformed_row_image_is_quarantined_with_raw_text(spark, source, target):
    # The JSON row image is deliberately truncated.
    truncated_json = '[{"FieldId":1,"Quan'
    source.add(
        legacy_audit_log=[
            make_log_entry(1, 1, truncated_json, '[{"FieldId":2}]'),
            make_log_entry(2, 1, new="[{}]"),
        ]
    )
    history_df = migrate_audit_log(spark, source.path, target)
    assert collect_tuples(history_df, "old_state", "old_field_id", "new_field_id") == [
        ("absent", None, None),
        ("broken", None, 2),
    ]
    assert collect_tuples(
        TableStore(spark, target).quarantine("audit_history").read(),
        "audit_id",
        "old_value",
    ) == [(1, truncated_json)]
