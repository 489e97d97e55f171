"""Test payment rules against hand-calculated cases, and verify updates to the settlement tables."""

from decimal import Decimal

import pytest

from grainbook.plans.settlement.payments import (
    member_settlement,
    settlement_adjustments,
    settlement_year_close,
)
from grainbook.plans.settlement.statements import settlement_pro_rata
from grainbook.sources.store import TableStore
from tests.support.compare import collect_tuples
from tests.support.sources import (
    Source,
    make_account,
    make_change,
    make_field,
    make_harvest,
    load,
    quote,
)
from tests.support.stops import run_with_injected_failures


@pytest.fixture
def farms(source) -> Source:
    """Member 1 grew 300 bushels of crop 1 in 2023 and 100 of crop 2 in 2024. Member 2 grew 100 of crop 1 in 2024."""
    return source.add(
        member_accounts=[make_account(1), make_account(2), make_account(3)],
        farm_fields=[make_field(1, 1), make_field(2, 2), make_field(3, 3)],
        harvests=[
            make_harvest(1, harvest_date="2023-08-01", quantity=300),
            make_harvest(2, crop_type_id=2, grade_code="89.995"),
            make_harvest(3, field_id=2, grade_code="B+"),
        ],
        commodity_prices=[
            quote(1, 1, "2023-12-28", 4),
            quote(2, 2, "2023-12-29", 9),
            quote(9, 1, "2024-12-31", 5),
            quote(7, 1, "2024-12-31", 6),
            quote(8, 2, "2024-12-31", 10),
        ],
    )


def read_payments(spark, target: str) -> list[tuple]:
    return collect_tuples(
        TableStore(spark, target)["settlements"].read(),
        "member_id",
        "settlement_year",
        "total_payment",
    )


def test_payment_uses_lifetime_top_crop_price_on_last_market_day_of_year(
    spark, farms, target
):
    member_settlement(spark, farms.path, target)
    run_with_injected_failures(lambda: member_settlement(spark, farms.path, target))
    assert read_payments(spark, target) == [
        (1, 2023, None),
        (1, 2024, 575),
        (2, 2024, 500),
    ]


def test_year_close_overwrites_only_selected_year_and_members(spark, farms, target):
    member_settlement(spark, farms.path, target)
    close_result = run_with_injected_failures(
        lambda: settlement_year_close(spark, farms.path, target)
    )
    assert collect_tuples(close_result, "member_id", "outcome") == [
        (1, "paid"),
        (2, "bad_grade"),
        (3, "no_harvests"),
    ]
    assert read_payments(spark, target) == [
        (1, 2023, None),
        (1, 2024, 575),
        (2, 2024, None),
        (3, 2024, None),
    ]

    farms.add(
        harvests=[make_harvest(4, field_id=3, quantity=2), make_harvest(5, field_id=1)]
    )
    settlement_year_close(spark, farms.path, target, member_ids=[3])
    settlement_year_close(spark, farms.path, target, year=2023, member_ids=[1])
    assert read_payments(spark, target) == [
        (1, 2023, None),
        (1, 2024, 575),
        (2, 2024, None),
        (3, 2024, 10),
    ]
    exceptions = TableStore(spark, target)["settlement_exceptions"].read()
    unpaid = collect_tuples(exceptions, "member_id", "settlement_year", "outcome")
    assert unpaid == [(1, 2023, "no_price"), (2, 2024, "bad_grade")]


def test_adjustments_propagate_to_other_years_and_are_idempotent(spark, farms, target):
    def read_ledger() -> list[tuple]:
        return collect_tuples(
            TableStore(spark, target)["settlement_ledger"].read(),
            "revision",
            "settlement_year",
            "adjustment",
        )

    farms.add(
        harvest_changes=[make_change(1, 9, new=load(crop_type_id=2, quantity=300))]
    )
    run_with_injected_failures(
        lambda: settlement_adjustments(spark, farms.path, target)
    )
    adjustments = settlement_adjustments(spark, farms.path, target)
    assert collect_tuples(adjustments) == [
        (1, 2023, 1, 2, None, 2700, 2700),
        (1, 2024, 1, 2, 575, 4600, 4025),
    ]
    assert read_ledger() == [(1, 2023, 2700), (1, 2024, 4025)]
    assert read_payments(spark, target) == [
        (1, 2023, 2700),
        (1, 2024, 4600),
        (2, 2024, 500),
    ]

    farms.add(harvest_changes=[make_change(2, 9)])
    assert collect_tuples(settlement_adjustments(spark, farms.path, target)) == []
    assert read_ledger()[2:] == [(2, 2023, -2700), (2, 2024, -4025)]


def test_adjustment_is_reversed_when_member_year_has_no_remaining_harvests(
    spark, farms, target
):
    settlement_adjustments(
        spark,
        farms.add(harvest_changes=[make_change(1, 9, new=load(field_id=3))]).path,
        target,
    )
    settlement_adjustments(
        spark, farms.add(harvest_changes=[make_change(2, 9)]).path, target
    )
    assert collect_tuples(
        TableStore(spark, target)["settlement_ledger"].read(), "revision", "adjustment"
    ) == [(1, 500), (2, -500)]


def read_settlement_tables(spark, target: str) -> tuple[list, list, list]:
    store = TableStore(spark, target)
    ledger = collect_tuples(
        store["settlement_ledger"].read(),
        "member_id",
        "revision",
        "adjustment",
        "reason",
    )
    return (
        read_payments(spark, target),
        collect_tuples(store["settlement_exceptions"].read(), "member_id", "outcome"),
        ledger,
    )


def test_payment_is_withheld_until_exception_is_resolved(spark, farms, target):
    settlement_year_close(spark, farms.path, target)
    settlements_at_close = collect_tuples(
        TableStore(spark, target)["settlements"].read()
    )
    tables_at_close = read_settlement_tables(spark, target)
    assert tables_at_close == (
        [(1, 2024, 575), (2, 2024, None), (3, 2024, None)],
        [(2, "bad_grade"), (3, "no_harvests")],
        [],
    )
    settlement_adjustments(spark, farms.path, target)
    assert (
        read_settlement_tables(spark, target) == tables_at_close
        and collect_tuples(TableStore(spark, target)["settlements"].read())
        == settlements_at_close
    )

    settlement_adjustments(
        spark,
        farms.add(harvest_changes=[make_change(1, 9, new=load(field_id=2))]).path,
        target,
    )
    assert read_settlement_tables(spark, target) == tables_at_close

    farms.add(
        harvest_changes=[
            make_change(2, 3, new=load(field_id=2)),
            make_change(3, 2, new=load(grade_code="A")),
        ]
    )
    run_with_injected_failures(
        lambda: settlement_adjustments(spark, farms.path, target)
    )
    assert read_settlement_tables(spark, target) == (
        [(1, 2024, None), (2, 2024, 1000), (3, 2024, None)],
        [(1, "bad_grade"), (3, "no_harvests")],
        [(1, 1, -575, "adjustment"), (2, 1, 1000, "adjustment")],
    )


def test_settlement_preserves_closed_year_and_reclosing_posts_difference(
    spark, farms, target
):
    settlement_year_close(spark, farms.path, target)
    recomputed = member_settlement(
        spark, farms.add(harvests=[make_harvest(4)]).path, target
    )
    assert collect_tuples(recomputed, "member_id", "total_payment") == [
        (1, None),
        (1, 1150),
        (2, 500),
    ]
    assert read_payments(spark, target) == [
        (1, 2023, None),
        (1, 2024, 575),
        (2, 2024, None),
        (3, 2024, None),
    ]
    settlement_year_close(spark, farms.path, target)
    assert read_settlement_tables(spark, target)[2] == [(1, 1, 575, "year_close")]


def test_overflowing_payment_is_withheld_with_overflow_outcome(spark, farms):
    farms.add(commodity_prices=[quote(10, 1, "2024-12-31", 10**14)])
    close_result = settlement_year_close(spark, farms.path, member_ids=[1])
    assert collect_tuples(close_result, "outcome", "total_payment") == [
        ("payment_overflow", None)
    ]


def test_pro_rata_shares_sum_to_total_payment(spark, source):
    source.add(
        farm_fields=[make_field(field_id) for field_id in (1, 2, 3)],
        harvests=[
            make_harvest(field_id, field_id=field_id, quantity="0.01")
            for field_id in (1, 2, 3)
        ],
        commodity_prices=[quote(1, 1, "2024-12-31", "0.3333")],
    )
    shares = [
        share
        for _, share in collect_tuples(
            settlement_pro_rata(spark, source.path), "field_id", "field_payment"
        )
    ]
    assert shares == [Decimal("0.0033"), Decimal("0.0034"), Decimal("0.0033")]
