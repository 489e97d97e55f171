"""Reorder alerts and expiry valuation for fertilizer stock."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from grainbook.operators.frames import summarize
from grainbook.sources.schemas import FERTILIZER_STOCK
from grainbook.sources.tables import Source, read_table


def reorder_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Return lots at or below their reorder level, with the shortfall and its cost. A null level raises no alert."""
    return (
        read_table(spark, source, FERTILIZER_STOCK)
        .filter("quantity_on_hand <= reorder_level")
        .selectExpr(
            "stock_id",
            "product_name",
            "manufacturer_name",
            "unit",
            "quantity_on_hand",
            "reorder_level",
            "reorder_level - quantity_on_hand AS shortfall",
            "CAST((reorder_level - quantity_on_hand) * cost_per_unit AS decimal(30,4)) AS reorder_cost",
        )
    )


def stock_expiry_value(
    spark: SparkSession,
    source: Source,
    *,
    day: date = date(2025, 1, 1),
    horizon_days: int = 90,
) -> DataFrame:
    """Compute the total, expired and soon-to-expire stock value per product and unit as of ``day``.

    Product names are trimmed and compared case-insensitively. A lot with no expiration date never expires.
    """
    is_expired = f"expiration_date < DATE '{day}'"
    is_expiring = f"expiration_date >= DATE '{day}' AND expiration_date < DATE '{day + timedelta(horizon_days)}'"
    return summarize(
        read_table(spark, source, FERTILIZER_STOCK).selectExpr(
            "*", "quantity_on_hand * cost_per_unit AS lot_value"
        ),
        ["lower(trim(product_name)) AS product", "unit"],
        "count(*) AS lot_count",
        f"CAST(sum(if({is_expired}, 0, quantity_on_hand)) AS decimal(22,2)) AS usable_quantity",
        "sum(lot_value) AS stock_value",
        f"sum(if({is_expired}, lot_value, 0)) AS expired_value",
        f"sum(if({is_expiring}, lot_value, 0)) AS expiring_value",
        f"min(expiration_date) FILTER (WHERE NOT {is_expired}) AS next_expiry",
    )
