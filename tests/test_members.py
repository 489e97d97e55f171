"""Tests for member enrollment and sync against a shared accounts table."""

from datetime import datetime
from pathlib import Path

from grainbook.plans.members.enrollment import enroll_new_members
from grainbook.plans.members.sync import sync_member_accounts
from grainbook.sources.store import TableStore
from tests.support.compare import collect_tuples
from tests.support.sources import make_account, update
from tests.support.stops import run_with_injected_failures


def test_enrollment_ids_are_stable_across_failures_and_reruns(spark, source, target):
    source.add(
        member_accounts=[make_account(1)],
        member_updates=[
            update(1, 40),
            update(5, None, member_number="N"),
            update(6, None, member_number="M1"),
        ],
    )
    run_with_injected_failures(lambda: enroll_new_members(spark, source.path, target))
    enroll_new_members(spark, source.path, target)
    source.add(
        member_updates=[
            update(2, None, city="Ames"),
            update(7, None, member_number="N"),
        ]
    )
    outcomes_df = enroll_new_members(spark, source.path, target)
    assert collect_tuples(outcomes_df, "update_id", "outcome", "member_id") == [
        (2, "enrolled", 42),
        (5, "enrolled", 41),
        (6, "taken", None),
        (7, "duplicate", None),
    ]
    store = TableStore(spark, target)
    accounts = collect_tuples(
        store["member_accounts"].read(),
        "member_id",
        "city",
        "status",
        "created_date = modified_date",
    )
    assert accounts == [
        (1, None, None, None),
        (41, None, "Active", True),
        (42, "Ames", "Active", True),
    ]
    assert collect_tuples(store.quarantine("enrollments").read(), "update_id") == [
        (6,),
        (7,),
    ]


def test_only_newer_update_restores_deleted_member(spark, source, target):
    source.add(
        member_accounts=[
            make_account(1, created_date="2020-01-01", modified_date="2024-01-01")
        ],
        member_updates=[update(2, 1, is_deleted=True, modified_date="2025-01-03")],
    )
    assert collect_tuples(sync_member_accounts(spark, source.path, target)) == []

    # Processed extracts are not read again, so corrupting one has no effect.
    (Path(source.path) / "member_updates.parquet" / "0001.parquet").write_bytes(
        b"made up for the test"
    )
    source.add(member_updates=[update(3, 1, modified_date="2025-01-02")])
    assert collect_tuples(sync_member_accounts(spark, source.path, target)) == []

    source.add(member_updates=[update(1, 1, modified_date="2025-01-04")])
    accounts_df = sync_member_accounts(spark, source.path, target)
    assert collect_tuples(accounts_df, "member_id", "created_date", "origin") == [
        (1, datetime(2020, 1, 1), "updated")
    ]


def test_deleted_member_is_not_reenrolled(spark, source, target):
    enroll_new_members(spark, source.add(member_updates=[update(1, None)]).path, target)
    source.add(
        member_updates=[update(2, 1, is_deleted=True, modified_date="2999-01-01")]
    )
    sync_member_accounts(spark, source.path, target)
    assert collect_tuples(
        enroll_new_members(spark, source.path, target), "member_id"
    ) == [(1,)]
    assert collect_tuples(TableStore(spark, target)["member_accounts"].read()) == []
