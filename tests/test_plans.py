"""Query plans avoid unnecessary scans and shuffles, and evaluate expensive expressions only once."""

import re

import pytest

from grainbook.plans.audit.legacy import audit_column_changes
from grainbook.plans.land.boundaries import field_boundary_acreage
from grainbook.plans.migration.catch_up import apply_harvest_changes
from grainbook.plans.migration.tables import migrate_harvests
from grainbook.plans.prices.valuation import harvest_market_value
from grainbook.plans.production import reports
from grainbook.plans.production.reports import production_rollup, top_fields_by_crop
from grainbook.plans.rotation.advice import rotation_recommendation
from grainbook.sources.schemas import HARVESTS
from grainbook.sources.store import TableStore
from grainbook.sources.tables import read_tables
from tests.support.compare import get_physical_plan, collect_tuples


def count(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_rotation_recommendation_pushes_field_filter_into_single_scan(spark, sample):
    plan = get_physical_plan(rotation_recommendation(spark, sample, field_ids=[3, 4]))
    assert (
        "In(field_id, [3,4])" in plan
        and count(plan, "Scan") == 1
        and count(plan, "Exchange") == 0
    )


def test_market_value_avoids_shuffle_when_quotes_exceed_broadcast_threshold(
    spark, data_dir
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "500k")
    try:
        plan = get_physical_plan(harvest_market_value(spark, str(data_dir / "sf0.1")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert count(plan, "Exchange") == 0


def test_ranking_applies_partial_limit_before_shuffle(spark, sample):
    assert "row_number(), 10, Partial" in get_physical_plan(
        top_fields_by_crop(spark, sample)
    )


def test_rollup_partition_count_scales_with_harvest_count(spark, database, monkeypatch):
    expected, (harvests,) = collect_tuples(
        production_rollup(spark, database)
    ), read_tables(spark, database, HARVESTS)
    monkeypatch.setattr(reports, "HARVESTS_PER_TASK", harvests.count() // 10 + 1)
    rollup = production_rollup(spark, database)
    assert re.search(
        r"hashpartitioning\(field_id#\d+L, 10\), REPARTITION_BY_NUM",
        get_physical_plan(rollup),
    )
    assert collect_tuples(rollup) == expected


def test_row_images_and_boundaries_are_decoded_once(spark, sample):
    assert (
        get_physical_plan(audit_column_changes(spark, sample)).count("from_json(") == 2
    )
    assert (
        count(
            get_physical_plan(field_boundary_acreage(spark, sample)), "ArrowEvalPython"
        )
        == 1
    )


def test_year_filter_prunes_migrated_harvest_partitions(spark, sample, target):
    migrate_harvests(spark, sample, target)
    plan = get_physical_plan(
        TableStore(spark, target)["harvests"].read().filter("harvest_year = 2020")
    )
    assert re.search(r"PartitionFilters: .*harvest_year#\d+ = 2020", plan)


@pytest.mark.parametrize("is_migrated", [False, True])
def test_merged_harvests_are_read_in_single_scan_without_shuffle(
    spark, sample, target, at_scale, is_migrated
):
    if is_migrated:
        migrate_harvests(spark, sample, target)
    apply_harvest_changes(spark, sample, target)
    plan = get_physical_plan(TableStore(spark, target)["harvests"].read())
    assert "Exchange" not in plan and count(plan, "Scan") == 1
