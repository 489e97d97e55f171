"""Forecast each crop's price one month ahead."""

from pyspark.sql import DataFrame, SparkSession

from grainbook.plans.prices.quotes import compute_monthly_medians
from grainbook.sources.schemas import COMMODITY_PRICES
from grainbook.sources.tables import Source, read_table

# Pseudo-count of zero observations included in the mean seasonal log return to shrink it towards zero.
_SHRINKAGE = 2


def price_forecast(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2024,
    min_months: int = 12,
    largest_move: float = 0.4,
) -> DataFrame:
    """Forecast each month of a year from the preceding months, and return it with the actual median price.

    The forecast is the crop's last price, adjusted by its mean seasonal log return for the calendar month. A price
    whose absolute log return exceeds ``largest_move`` is treated as an outlier caused by sparse or erratic quotes: the
    return is excluded from the mean, and the price is replaced by the median of the last three. A crop needs at least
    ``min_months`` earlier prices.
    """
    threshold = f"double('{largest_move}')"
    crop_window = "OVER (PARTITION BY crop_type_id ORDER BY month_start {})"
    seasonal_window = """OVER (PARTITION BY crop_type_id, month(month_start) ORDER BY month_start
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        compute_monthly_medians(read_table(spark, source, COMMODITY_PRICES))
        .selectExpr(
            "*",
            f"row_number() {crop_window.format('')} - 1 AS earlier_months",
            f"lag(monthly_price) {crop_window.format('')} AS latest",
            f"percentile(monthly_price, 0.5) {crop_window.format('ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING')} AS recent",
        )
        .selectExpr(
            "*",
            f"if(abs(ln(try_divide(latest, recent))) <= {threshold}, latest, recent) AS level",
        )
        .selectExpr("*", "ln(try_divide(monthly_price, level)) AS jump")
        .selectExpr("*", f"if(abs(jump) <= {threshold}, jump, NULL) AS move")
        .selectExpr(
            "*",
            f"sum(move) {seasonal_window} / (count(move) {seasonal_window} + {_SHRINKAGE}) AS usual",
        )
        .filter(f"year(month_start) = {year:d} AND earlier_months >= {min_months:d}")
        .selectExpr(
            "crop_type_id",
            "month_start",
            "monthly_price AS actual_price",
            "greatest(level * exp(coalesce(usual, 0)), 0D) AS predicted_price",
        )
    )
