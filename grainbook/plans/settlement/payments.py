"""Compute member payments and maintain the settlements table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainbook.operators.frames import run_concurrently
from grainbook.operators.joins import materialize_for_join, prefilter_by_batch
from grainbook.plans.migration.catch_up import get_latest_changes, apply_changes
from grainbook.plans.settlement.books import (
    EXCEPTION_COLUMNS,
    SettlementTables,
    closed,
    mark_provisional,
)
from grainbook.plans.settlement.rules import (
    MEMBER_YEAR_KEY,
    SETTLEMENT_COLUMNS,
    aggregate_field_deliveries,
    compute_settlements,
    get_settlement_prices,
    compare_settlements,
)
from grainbook.sources.schemas import (
    COMMODITY_PRICES,
    FARM_FIELDS,
    HARVEST_CHANGES,
    HARVESTS,
    MEMBER_ACCOUNTS,
)
from grainbook.sources.scratch import materialize
from grainbook.sources.store import TableStore
from grainbook.sources.tables import Source, read_tables


def member_settlement(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Compute payments for every member and year with harvests, and write them to the ``settlements`` table.

    Closed or adjusted settlements are not overwritten. Non-numeric grade codes are ignored here; the year-end close
    applies stricter validation.
    """
    harvests, fields, prices = read_tables(
        spark, source, HARVESTS, FARM_FIELDS, COMMODITY_PRICES
    )
    settlements = mark_provisional(
        compute_settlements(
            aggregate_field_deliveries(harvests, fields), get_settlement_prices(prices)
        )
    )
    return (
        SettlementTables(TableStore(spark, target))
        .replace_provisional(settlements)
        .select(*SETTLEMENT_COLUMNS)
    )


def settlement_year_close(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    year: int = 2024,
    member_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Close a settlement year for all or selected accounts, and report the reason for each unpaid member.

    Invalid input (a yield or payment that overflows its column, or any invalid grade code) blocks only the affected
    member's payment. The selected accounts' rows for the year are replaced in ``settlements``, and those of unpaid
    accounts in ``settlement_exceptions``. Other years and accounts are unchanged. If a previously closed or adjusted
    payment changes, the difference is recorded in ``settlement_ledger``.
    """
    members, fields, harvests, prices = read_tables(
        spark, source, MEMBER_ACCOUNTS, FARM_FIELDS, HARVESTS, COMMODITY_PRICES
    )
    member_filter = (
        F.lit(True) if member_ids is None else F.col("member_id").isin(list(member_ids))
    )
    scope_filter = member_filter & (F.col("settlement_year") == year)
    if member_ids is not None:
        fields = materialize_for_join(
            fields.filter(member_filter).select("field_id", "member_id")
        )
        harvests = prefilter_by_batch(harvests, fields, "field_id")
    settlements = compute_settlements(
        aggregate_field_deliveries(harvests, fields), get_settlement_prices(prices)
    ).filter(scope_filter)
    closed_settlements = materialize(
        closed(
            members.filter(member_filter).withColumn("settlement_year", F.lit(year)),
            settlements,
        )
    )
    SettlementTables(TableStore(spark, target)).close(closed_settlements, scope_filter)
    return closed_settlements.select(*EXCEPTION_COLUMNS, "total_payment")


def settlement_adjustments(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Restate settlements with the change feed's late-arriving harvests and corrections, and return changed payments.

    A change can alter a member's top crop and therefore their payments for other years. Changed rows are merged into
    ``settlements``, and each payment adjustment is recorded in ``settlement_ledger``. In a closed year, a payment is
    withheld while it fails the year-end close checks, so the ledger balance may be lower than this result shows.
    """
    harvests, changes, fields, prices = read_tables(
        spark, source, HARVESTS, HARVEST_CHANGES, FARM_FIELDS, COMMODITY_PRICES
    )
    year_end_prices = get_settlement_prices(prices)
    corrected_harvests = apply_changes(harvests, get_latest_changes(changes))
    payable_harvests = corrected_harvests.dropna(
        subset=["crop_type_id", "harvest_date", "quantity"]
    )

    def compute_provisional_settlements(harvests_df: DataFrame) -> DataFrame:
        return materialize(
            mark_provisional(
                compute_settlements(
                    aggregate_field_deliveries(harvests_df, fields), year_end_prices
                )
            )
        )

    before, after = run_concurrently(
        spark,
        partial(compute_provisional_settlements, harvests),
        partial(compute_provisional_settlements, payable_harvests),
    )
    SettlementTables(TableStore(spark, target)).adjust(before, after)
    comparison = compare_settlements(before, after)
    return comparison.filter(
        "old.total_payment IS DISTINCT FROM new.total_payment"
    ).selectExpr(
        *MEMBER_YEAR_KEY,
        "old.top_crop_id AS old_top_crop_id",
        "new.top_crop_id AS new_top_crop_id",
        "old.total_payment AS old_payment",
        "new.total_payment AS new_payment",
        "difference AS adjustment",
    )
