"""Aggregate each crop's quotes to a single representative price.

Quotes are first aggregated by crop and day, so downstream steps process at most one row per crop and day,
regardless of the number of markets and quotes.
"""

from pyspark.sql import DataFrame, SparkSession

from grainbook.operators.frames import summarize
from grainbook.operators.ordering import Ordering
from grainbook.sources.schemas import COMMODITY_PRICES
from grainbook.sources.tables import Source, read_table


def get_closing_quotes(prices: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Return the last entered quote (highest ``price_id``) per crop and market date."""
    return summarize(
        prices,
        ["crop_type_id", *extra_group_cols, "market_date"],
        "max(price_id) AS price_id",
        "max_by(price_per_bushel, price_id) AS price_per_bushel",
    )


def get_last_quotes_of_year(prices: DataFrame) -> DataFrame:
    """Return the last closing quote per crop and year. ``is_year_end`` is true if no crop was quoted later that year."""
    return summarize(
        get_closing_quotes(prices),
        ["year(market_date) AS settlement_year", "crop_type_id"],
        "max(market_date) AS price_date",
        "max_by(price_per_bushel, market_date) AS price_per_bushel",
    ).selectExpr(
        "*",
        "price_date = max(price_date) OVER (PARTITION BY settlement_year) AS is_year_end",
    )


def get_current_prices(prices: DataFrame) -> DataFrame:
    """Return each crop's highest quote on its latest market date as ``current_price``, regardless of age."""
    daily_highs = summarize(
        prices, ["crop_type_id", "market_date"], "max(price_per_bushel) AS high"
    )
    return summarize(
        daily_highs,
        ["crop_type_id"],
        "max(market_date) AS price_date",
        "max_by(high, market_date) AS current_price",
    )


def compute_monthly_medians(prices: DataFrame) -> DataFrame:
    """Compute ``monthly_price``, the exact median quote per crop and calendar month, which is robust to outliers."""
    group_cols = ["crop_type_id", "month_start"]
    middle_values = Ordering.of(prices, "price_per_bushel").values_at(
        prices.selectExpr("*", "trunc(market_date, 'month') AS month_start"),
        group_cols,
        "array((group_rows + 1) DIV 2, group_rows DIV 2 + 1)",
    )
    return summarize(
        middle_values,
        group_cols,
        "CAST(avg(price_per_bushel) AS double) AS monthly_price",
    )


def year_end_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the last price per crop and year, flagging those from the year's last market day, as payments require."""
    return get_last_quotes_of_year(read_table(spark, source, COMMODITY_PRICES))


def current_crop_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return each crop's current price for crop planning, with its date so that stale prices can be identified."""
    return get_current_prices(read_table(spark, source, COMMODITY_PRICES))
