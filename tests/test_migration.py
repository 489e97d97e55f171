"""Tests for migration job output, failure recovery, idempotency and interactions between jobs."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from grainbook.plans.migration.catch_up import apply_harvest_changes
from grainbook.plans.migration.cutover import cutover_database
from grainbook.plans.migration.depot_files import (
    load_harvest_export,
    load_harvest_files,
)
from grainbook.plans.migration.recovery import (
    repair_migrated_harvests,
    rollback_harvests,
)
from grainbook.plans.migration.tables import (
    migrate_commodity_prices,
    migrate_fields,
    migrate_harvests,
)
from grainbook.sources.schemas import SOURCE_TABLES
from grainbook.sources.store import TableStore
from grainbook.sources.tables import Inputs
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.sources import (
    Source,
    make_account,
    box,
    make_change,
    crop,
    make_field,
    make_harvest,
    load,
    make_log_entry,
    quote,
    read_rows,
    update,
    wkb,
)
from tests.support.stops import (
    INJECTED_FAILURE_MESSAGE,
    run_with_injected_failures,
    stopping_after,
)


@pytest.fixture
def farm(source) -> Source:
    """Source data where member 2's state is too long, so its rejection cascades to field 2 and harvest 2."""
    return source.add(
        crop_types=[crop(1)],
        member_accounts=[make_account(1), make_account(2, state="Iowa")],
        farm_fields=[make_field(1, 1), make_field(2, 2)],
        harvests=[
            make_harvest(1),
            make_harvest(2, field_id=2),
            make_harvest(3, field_id=9),
        ],
    )


def rewrite_source(source: Source, output_dir: Path, transform) -> str:
    output_dir.mkdir()
    for spec in SOURCE_TABLES:
        pq.write_table(
            transform(pq.read_table(f"{source.path}/{spec.name}.parquet")),
            output_dir / f"{spec.name}.parquet",
        )
    return str(output_dir)


def test_loaded_boundaries_are_little_endian_and_quarantined_ones_are_unchanged(
    spark, farm, target
):
    big_endian = wkb(box(0, 0, 1, 1), order=">")
    farm.add(
        farm_fields=[
            make_field(3, gps_boundary=big_endian),
            make_field(4, 9, gps_boundary=big_endian),
        ]
    )
    migrate_fields(spark, farm.path, target)
    migrate_fields(spark, farm.path, target)
    store = TableStore(spark, target)
    loaded_df = store["farm_fields"].read().filter("field_id > 2")
    assert collect_tuples(loaded_df, "gps_boundary", "srid") == [
        (wkb(box(0, 0, 1, 1)), 4326)
    ]
    assert collect_tuples(
        store.quarantine("farm_fields").read(), "gps_boundary", "outcome"
    ) == [(big_endian, "no_member")]


def test_quotes_are_migrated_exactly_once_when_more_arrive_before_restart(
    spark, farm, target
):
    farm.add(
        commodity_prices=[quote(1, 1, "2024-05-01", 5), quote(2, 9, "2024-05-01", 5)]
    )
    with stopping_after(2), pytest.raises(RuntimeError, match=INJECTED_FAILURE_MESSAGE):
        migrate_commodity_prices(spark, farm.path, target)
    farm.add(commodity_prices=[quote(3, 1, "2024-05-02", 5)])
    run_with_injected_failures(
        lambda: migrate_commodity_prices(spark, farm.path, target)
    )
    farm.add(commodity_prices=[quote(4, 1, "2017-01-01", 5)])
    outcomes_df = migrate_commodity_prices(spark, farm.path, target)
    assert collect_tuples(outcomes_df, "price_id", "outcome") == [
        (1, "loaded"),
        (2, "no_crop"),
        (3, "loaded"),
        (4, "loaded"),
    ]
    assert collect_tuples(
        TableStore(spark, target)["commodity_prices_progress"].read(),
        "price_id",
        "quotes",
    ) == [(3, 3), (4, 1)]


def test_cutover_cascades_release_and_quarantine_to_child_rows(
    spark, farm, target, tmp_path
):
    def read_loaded_and_quarantined() -> tuple[list, list]:
        store = TableStore(spark, target)
        loaded = collect_tuples(store["harvests"].read(), "harvest_id", "yield_bushels")
        return loaded, collect_tuples(
            store.quarantine("harvests").read(), "harvest_id", "outcome"
        )

    farm.add(
        member_updates=[update(1, 2, state="IA")], harvest_changes=[make_change(5, 3)]
    )
    with stopping_after(17), pytest.raises(
        RuntimeError, match=INJECTED_FAILURE_MESSAGE
    ):
        cutover_database(spark, farm.path, target)
    released = [
        ("farm_fields", 2, "parent_rejected", "loaded", False),
        ("harvests", 2, "parent_rejected", "loaded", False),
        ("harvests", 3, "orphan", None, False),
        ("member_accounts", 2, "too_long", "loaded", True),
    ]
    assert collect_tuples(cutover_database(spark, farm.path, target)) == released
    assert read_loaded_and_quarantined() == ([(1, 100), (2, 100)], [])

    late_changes = [
        make_change(4, 3, new=load()),
        make_change(6, 4, new=load(field_id=2, quantity=None)),
    ]
    late_source = Source(tmp_path / "later").add(
        member_updates=[update(2, 1, is_deleted=True)], harvest_changes=late_changes
    )
    assert set(
        collect_tuples(
            cutover_database(spark, Inputs(farm.path, feeds=late_source.path), target)
        )
    ) == {
        *released,
        ("member_accounts", 1, "loaded", None, False),
        ("farm_fields", 1, "loaded", "orphan", False),
        ("harvests", 1, "loaded", "parent_rejected", False),
        ("harvests", 4, None, "missing", False),
    }
    assert read_loaded_and_quarantined() == (
        [(2, 100)],
        [(1, "parent_rejected"), (4, "missing")],
    )


def test_cdc_merges_into_migrated_harvests_and_late_changes_do_not_undo_deletes(
    spark, farm, target, tmp_path
):
    columns = ("harvest_id", "yield_bushels", "last_change_id")
    farm.add(
        harvest_changes=[make_change(5, 1), make_change(6, 7, new=load(quantity=1))]
    )
    run_with_injected_failures(lambda: migrate_harvests(spark, farm.path, target))
    merged_df = run_with_injected_failures(
        lambda: apply_harvest_changes(spark, farm.path, target)
    )
    assert collect_tuples(merged_df, *columns) == [(2, 100, None), (7, 1, 6)]

    late_source = Source(tmp_path / "late").add(
        harvest_changes=[
            make_change(4, 1, new=load()),
            make_change(3, 2, new=load(quantity=2)),
        ]
    )
    assert collect_tuples(
        apply_harvest_changes(spark, late_source.path, target), *columns
    ) == [(2, 2, 3), (7, 1, 6)]

    migrate_harvests(spark, farm.path, target)
    assert collect_tuples(
        apply_harvest_changes(spark, farm.path, target), *columns
    ) == [(2, 100, None), (7, 1, 6)]


def test_repair_fixes_duplicate_missing_and_extra_rows(spark, farm, target):
    correct_row = make_harvest(1, yield_bushels=100)
    farm.add(
        migrated_harvests=[
            correct_row,
            correct_row,
            make_harvest(2, field_id=2, yield_bushels=100),
            make_harvest(8),
        ]
    )
    actions_df = run_with_injected_failures(
        lambda: repair_migrated_harvests(spark, farm.path, target)
    )
    applied_actions = collect_tuples(actions_df, "harvest_id", "action", "rows_removed")
    assert applied_actions == [(1, "replace", 2), (3, "insert", 0), (8, "delete", 1)]
    repaired_df = TableStore(spark, target)["migrated_harvests"].read()
    assert collect_tuples(repaired_df, "harvest_id", "yield_bushels") == [
        (1, 100),
        (2, 100),
        (3, 100),
    ]
    assert collect_tuples(repair_migrated_harvests(spark, farm.path, target)) == []


def test_rollback_writes_new_table_and_reports_unrecoverable_rows(spark, farm, target):
    # The second row image is deliberately truncated.
    entries = [
        make_log_entry(1, 1, '[{"Quantity":7}]', change_date="2024-06-01"),
        make_log_entry(2, 2, '[{"Qua'),
    ]
    farm.add(legacy_audit_log=entries)
    assert collect_tuples(
        rollback_harvests(spark, farm.path), "harvest_id", "quantity"
    ) == [(1, 100), (2, None), (3, 100)]
    rollback_harvests(spark, farm.path, target, to=datetime(2024, 1, 1))
    store = TableStore(spark, target)
    assert collect_tuples(
        store["rolled_back_harvests"].read(), "harvest_id", "quantity"
    ) == [(1, 7), (3, 100)]
    assert collect_tuples(
        store["unrecoverable_harvests"].read(), "harvest_id", "audit_id"
    ) == [(2, 2)]


def test_depot_export_load_is_idempotent(spark, awkward, target):
    run_with_injected_failures(lambda: load_harvest_export(spark, awkward, target))
    expected = brute_force.expected_line_outcomes(
        read_rows(awkward, "harvest_export_lines")
    )
    assert_same_rows(load_harvest_export(spark, awkward, target), expected)
    quarantine_df = TableStore(spark, target).quarantine("staged_harvests").read()
    assert quarantine_df.columns == [
        "line_id",
        "file_name",
        "line_no",
        "line_text",
        "outcome",
    ]


def test_depot_lines_are_numbered_sequentially_across_splits_and_runs(
    spark, awkward, target, tmp_path
):
    raw_lines = [row["line_text"] for row in read_rows(awkward, "harvest_export_lines")]
    input_dir = tmp_path / "in"
    line_records = []
    input_dir.mkdir()

    def write_depot_file(name: str, body: list[str], line_ending: str = "\n") -> None:
        (input_dir / name).write_bytes(line_ending.join(["header", *body]).encode())
        for line_no, text in enumerate(["header", *body], 1):
            line_records.append(
                {
                    "line_id": len(line_records) + 1,
                    "file_name": name,
                    "line_no": line_no,
                    "line_text": text,
                }
            )

    assert collect_tuples(load_harvest_files(spark, str(input_dir), target)) == []
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        write_depot_file("north depot+1.csv", ["", *raw_lines[:300]], "\r\n")
        write_depot_file("south.csv", raw_lines[300:400])
        load_harvest_files(spark, str(input_dir), target)
        write_depot_file("east.csv", raw_lines[350:])
        assert_same_rows(
            load_harvest_files(spark, str(input_dir), target),
            brute_force.expected_line_outcomes(line_records),
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
