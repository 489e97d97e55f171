"""Market value of each harvest as of its harvest date."""

from pyspark.sql import DataFrame, SparkSession

from grainbook.functions.units import bushels
from grainbook.operators.joins import lookup, materialize_for_join
from grainbook.plans.prices.quotes import get_closing_quotes
from grainbook.sources.schemas import COMMODITY_PRICES, HARVESTS
from grainbook.sources.tables import Source, read_tables

_CROP_DAY_KEY = ["crop_type_id", "harvest_date"]


def get_quotes_as_of(crop_dates: DataFrame, prices: DataFrame) -> DataFrame:
    """As-of join each distinct crop and harvest date to the crop's latest closing ``quote`` on or before that date."""
    quotes = get_closing_quotes(prices).selectExpr(
        "crop_type_id",
        "market_date AS harvest_date",
        "struct(market_date, price_id, price_per_bushel) AS entered",
    )
    latest_quote_expr = (
        "max(entered) OVER (PARTITION BY crop_type_id ORDER BY harvest_date)"
    )
    timeline = crop_dates.unionByName(quotes, allowMissingColumns=True).selectExpr(
        "*", f"{latest_quote_expr} AS quote"
    )
    return timeline.filter("entered IS NULL").drop("entered")


def harvest_market_value(spark: SparkSession, source: Source) -> DataFrame:
    """Value each harvest at its crop's latest price as of the harvest date, regardless of the price's age.

    The as-of join runs once per distinct crop and date, and the result is joined back to the harvests.
    """
    harvests, prices = read_tables(spark, source, HARVESTS, COMMODITY_PRICES)
    as_of_quotes = materialize_for_join(
        get_quotes_as_of(harvests.select(*_CROP_DAY_KEY).distinct(), prices)
    )
    return lookup(
        harvests.withColumn("bushels", bushels()), as_of_quotes, _CROP_DAY_KEY
    ).selectExpr(
        "harvest_id",
        "bushels",
        "quote.price_id",
        "quote.price_per_bushel",
        "datediff(harvest_date, quote.market_date) AS price_age_days",
        "CAST(bushels * quote.price_per_bushel AS decimal(31,4)) AS market_value",
    )
