"""Check jobs that have no DuckDB reference query against brute-force Python implementations."""

from collections import Counter, defaultdict

from grainbook.plans.land.boundaries import field_boundary_acreage, field_overlaps
from grainbook.plans.migration.cutover import cutover_database
from grainbook.plans.migration.depot_files import load_harvest_export
from grainbook.plans.migration.tables import migrate_fields
from grainbook.plans.reconciliation.data import reconcile_checksums
from grainbook.plans.reconciliation.database import reconcile_database
from grainbook.plans.rotation.planning import rotation_multi_season_plan
from grainbook.sources.schemas import HARVESTS
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.sources import read_rows, wkb


def test_boundary_acreage(spark, database):
    expected = []
    for row in read_rows(database, "farm_fields"):
        if rings := brute_force.parse_rings(row["gps_boundary"]):
            acres = brute_force.acres(rings)
            ratio = acres / float(row["acreage"]) if row["acreage"] > 0 else None
            status = "PASS" if ratio is not None and 0.9 <= ratio <= 1.1 else "FAIL"
            expected.append((row["field_id"], row["acreage"], acres, ratio, status))
    assert_same_rows(field_boundary_acreage(spark, database), expected)


def test_overlaps(spark, database):
    expected = brute_force.find_overlaps(database)
    assert expected
    assert_same_rows(field_overlaps(spark, database), expected)


def test_field_migration(spark, database):
    member_ids = {row["member_id"] for row in read_rows(database, "member_accounts")}
    crop_ids = {
        None,
        *(row["crop_type_id"] for row in read_rows(database, "crop_types")),
    }
    expected = []
    for row in read_rows(database, "farm_fields"):
        rings = brute_force.parse_rings(row["gps_boundary"])
        violations = {
            "too_long": brute_force.is_too_long("farm_fields", row),
            "bad_boundary": row["gps_boundary"] is not None and not rings,
            "no_member": row["member_id"] not in member_ids,
            "no_crop": row["current_crop_id"] not in crop_ids,
        }
        boundary = (
            (wkb(*rings).hex().upper(), 4326, sum(map(len, rings)))
            if rings
            else (None, None, None)
        )
        values = list(row.values())
        expected.append(
            (
                *values[:6],
                *boundary,
                *values[7:],
                next(filter(violations.get, violations), "loaded"),
            )
        )
    assert_same_rows(migrate_fields(spark, database), expected)


def test_cutover(spark, database):
    assert_same_rows(
        cutover_database(spark, database),
        brute_force.expected_cutover_changes(database),
    )


def test_database_reconciliation(spark, database):
    report_df = reconcile_database(spark, database).selectExpr(
        "*", "source_checksum = target_checksum"
    )
    assert_same_rows(
        report_df.drop("source_checksum", "target_checksum"),
        brute_force.expected_reconciliation_report(database),
    )


def test_harvest_export_line_outcomes(spark, database):
    expected = brute_force.expected_line_outcomes(
        read_rows(database, "harvest_export_lines")
    )
    assert len({row[2] for row in expected}) == 6
    assert_same_rows(load_harvest_export(spark, database), expected)


def test_five_season_plans(spark, awkward, at_scale):
    assert_same_rows(
        rotation_multi_season_plan(spark, awkward),
        brute_force.find_best_plans(awkward, seasons=5),
    )


def test_plans_with_all_crop_types(spark, sample):
    assert_same_rows(
        rotation_multi_season_plan(spark, sample, seasons=2),
        brute_force.find_best_plans(sample, seasons=2),
    )


def test_checksums_match_iff_rows_match(spark, database):
    buckets = defaultdict(lambda: (Counter(), Counter()))
    for side, table in enumerate(("harvests", "migrated_harvests")):
        for row in read_rows(database, table):
            buckets[row["harvest_id"] // 4][side][
                tuple(row[name] for name in HARVESTS.names)
            ] += 1
    assert_same_rows(
        reconcile_checksums(spark, database, bucket_ids=4).drop(
            "source_checksum", "target_checksum"
        ),
        [
            (bucket, source.total(), target.total(), source == target)
            for bucket, (source, target) in buckets.items()
        ],
    )
