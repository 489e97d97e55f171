"""Maintain a table of the latest price per crop and market."""

from pyspark.sql import DataFrame, SparkSession

from grainbook.operators.frames import union_all
from grainbook.operators.joins import semi_join
from grainbook.plans.prices.quotes import get_closing_quotes
from grainbook.sources.feeds import StreamOptions, process_stream, stream_table
from grainbook.sources.schemas import COMMODITY_PRICES
from grainbook.sources.store import TableStore
from grainbook.sources.tables import Source

_CROP_MARKET_KEY = ["crop_type_id", "market_name"]
_QUOTE_COLUMNS = ["market_date", "price_id", "price_per_bushel"]
_PREVIOUS_QUOTE_COLUMNS = ["previous_date", "previous_price_id", "previous_price"]


def get_last_two_closing_quotes(quotes: DataFrame) -> DataFrame:
    """Return one row per crop and market with the closing quotes of its last two quoted days."""
    window_spec = (
        f"OVER (PARTITION BY {', '.join(_CROP_MARKET_KEY)} ORDER BY market_date DESC)"
    )
    previous_quote_exprs = (
        f"lead({name}) {window_spec} AS {alias}"
        for name, alias in zip(_QUOTE_COLUMNS, _PREVIOUS_QUOTE_COLUMNS)
    )
    return (
        get_closing_quotes(quotes, "market_name")
        .selectExpr("*", f"row_number() {window_spec} AS recency")
        .filter("recency <= 2")
        .selectExpr("*", *previous_quote_exprs)
        .filter("recency = 1")
        .selectExpr(
            *_CROP_MARKET_KEY,
            *_QUOTE_COLUMNS,
            *_PREVIOUS_QUOTE_COLUMNS,
            "price_per_bushel - previous_price AS price_change",
        )
    )


def latest_prices_stream(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain ``price_board``: the latest price per crop and market, with its change since the previous quoted day.

    This table is the job's only state. Each batch's quotes are ranked together with the two stored quotes, so a late
    quote for an older day never replaces the latest price, but may replace the previous one.
    """
    price_board = TableStore(spark, target)["price_board"]

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        quotes = batch.select(*_CROP_MARKET_KEY, *_QUOTE_COLUMNS)
        if price_board.exists():
            stored_quotes = semi_join(
                price_board.read(),
                quotes.select(*_CROP_MARKET_KEY).distinct(),
                _CROP_MARKET_KEY,
            )
            previous_quotes = stored_quotes.filter("previous_date IS NOT NULL").select(
                *_CROP_MARKET_KEY, *_PREVIOUS_QUOTE_COLUMNS
            )
            quotes = union_all(
                [
                    quotes,
                    stored_quotes.select(*quotes.columns),
                    previous_quotes.toDF(*quotes.columns),
                ]
            )
        price_board.upsert(get_last_two_closing_quotes(quotes), label=batch_label)

    process_stream(
        stream_table(spark, source, COMMODITY_PRICES, pace),
        price_board,
        process_batch,
        pace,
    )
    return price_board.read().drop("previous_price_id")
