"""Tests for crop rotation recommendations and plans against hand-calculated results."""

from datetime import date
from decimal import Decimal
from grainbook.plans.reconciliation.logic import reconcile_rotation
from grainbook.plans.rotation.advice import (
    rotation_by_crop_history,
    rotation_by_soil_rules,
    rotation_recommendation,
)
from grainbook.plans.rotation.planning import rotation_multi_season_plan
from tests.support.compare import collect_tuples
from tests.support.sources import crop, make_field, make_harvest, quote, make_rule

RECOMMENDATION_COLUMNS = ("field_id", "crop_type_id", "total_score")


def test_recommends_highest_priced_alternative_crop_even_with_stale_price(
    spark, source
):
    source.add(
        crop_types=[crop(1), crop(2), crop(3), crop(4)],
        farm_fields=[
            make_field(1, current_crop_id=1),
            make_field(2, current_crop_id=3),
            make_field(3),
        ],
        commodity_prices=[
            quote(1, 2, "2024-01-01", 50),
            quote(2, 2, "2024-06-01", 5),
            quote(3, 3, "2019-01-01", 9),
        ],
    )
    expected = [(1, 3, Decimal("6.36")), (2, 2, Decimal("4.4"))]
    assert (
        collect_tuples(
            rotation_recommendation(spark, source.path), *RECOMMENDATION_COLUMNS
        )
        == expected
    )
    assert (
        collect_tuples(
            rotation_recommendation(spark, source.path, field_ids=[2, 3]),
            *RECOMMENDATION_COLUMNS,
        )
        == expected[1:]
    )
    assert (
        collect_tuples(
            rotation_by_soil_rules(spark, source.path), *RECOMMENDATION_COLUMNS
        )
        == expected
    )
    assert collect_tuples(reconcile_rotation(spark, source.path)) == [
        (1, 1, 3, 4, "FAIL"),
        (3, 1, 2, 1, "FAIL"),
    ]


def test_recommendation_and_plan_require_alternative_crop_but_only_plan_requires_prices(
    spark, source
):
    source.add(
        crop_types=[crop(5)],
        farm_fields=[
            make_field(1, current_crop_id=1),
            make_field(2, current_crop_id=5),
        ],
    )
    assert collect_tuples(
        rotation_recommendation(spark, source.path), *RECOMMENDATION_COLUMNS
    ) == [(1, 5, None)]
    assert collect_tuples(
        rotation_by_soil_rules(spark, source.path), *RECOMMENDATION_COLUMNS
    ) == [(1, 5, None)]
    assert collect_tuples(rotation_multi_season_plan(spark, source.path)) == []
    source.add(commodity_prices=[quote(1, 5, "2024-01-01", 5)])
    assert collect_tuples(rotation_multi_season_plan(spark, source.path)) == []


def test_optimal_plan_can_differ_from_greedy_choice(spark, source):
    source.add(
        crop_types=[crop(3), crop(4), crop(5)],
        farm_fields=[make_field(1, current_crop_id=3, soil_type="Peat")],
        commodity_prices=[
            quote(crop_id, crop_id, "2024-01-01", 0) for crop_id in (3, 4, 5)
        ],
        rotation_rules=[
            make_rule(1, 3, 4, 9),
            make_rule(2, 5, 3, 20, "Peat"),
            make_rule(3, 5, 3, 0),
        ],
    )
    assert collect_tuples(
        rotation_by_soil_rules(spark, source.path), "crop_type_id", "rule_id"
    ) == [(4, 1)]
    plan_df = rotation_multi_season_plan(spark, source.path, seasons=2)
    assert collect_tuples(plan_df) == [
        (1, 1, 5, Decimal("4.2"), Decimal("16.2")),
        (1, 2, 3, 12, Decimal("16.2")),
    ]


def test_skips_crop_during_rest_period_unless_no_priced_alternative_has_rested(
    spark, source
):
    def make_crop_harvest(
        harvest_id: int, field_id: int, crop_id: int, year: int
    ) -> dict:
        return make_harvest(
            harvest_id,
            field_id=field_id,
            crop_type_id=crop_id,
            harvest_date=f"{year}-01-01",
            quantity=0,
        )

    def get_recommendations(**options) -> list[tuple]:
        result_df = rotation_by_crop_history(spark, source.path, **options)
        return collect_tuples(
            result_df,
            "field_id",
            "crop_type_id",
            "last_grown_year",
            "is_rested",
            "passed_over_crop_id",
        )

    source.add(
        crop_types=[crop(crop_id) for crop_id in (1, 2, 3, 4)],
        commodity_prices=[quote(1, 2, "2024-01-01", 9), quote(2, 3, "2024-01-01", 5)],
        farm_fields=[make_field(field_id, current_crop_id=1) for field_id in (1, 2, 3)],
        harvests=[
            make_crop_harvest(1, 1, 2, 2022),
            make_crop_harvest(2, 2, 2, 2024),
            make_crop_harvest(3, 2, 3, 2023),
            make_crop_harvest(4, 3, 2, 2025),
        ],
    )
    assert get_recommendations() == [
        (1, 3, None, True, 2),
        (2, 2, 2024, False, None),
        (3, 2, None, True, None),
    ]
    assert get_recommendations(rest_years=1, field_ids=[1, 2]) == [
        (1, 2, 2022, True, None),
        (2, 3, 2023, True, 2),
    ]
    assert get_recommendations(year=2026, field_ids=[3]) == [(3, 3, None, True, 2)]
