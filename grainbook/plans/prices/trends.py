"""Price moving averages and correlations between crops."""

from pyspark.sql import DataFrame, SparkSession

from grainbook.operators.frames import summarize
from grainbook.operators.joins import salted_join
from grainbook.plans.prices.quotes import compute_monthly_medians
from grainbook.sources.schemas import COMMODITY_PRICES
from grainbook.sources.scratch import materialize
from grainbook.sources.tables import Source, read_table


def price_moving_average(
    spark: SparkSession, source: Source, *, days: int = 30
) -> DataFrame:
    """Compute each crop's mean daily price across all markets, and its moving average.

    Returns one row per calendar day from a crop's first quote to its last, forward-filling the price on days
    without quotes. The window functions run over daily rows rather than individual quotes.
    """
    date_window = "PARTITION BY crop_type_id ORDER BY market_date"
    daily_prices = summarize(
        read_table(spark, source, COMMODITY_PRICES),
        ["crop_type_id", "market_date"],
        "count(*) AS quotes",
        "min(price_per_bushel) AS low",
        "max(price_per_bushel) AS high",
        "CAST(sum(price_per_bushel) AS double) / count(*) AS daily_price",
    )
    return (
        daily_prices.selectExpr(
            "*",
            f"datediff(lead(market_date) OVER ({date_window}), market_date) AS days_to_next",
        )
        .selectExpr("*", "explode(sequence(0, coalesce(days_to_next, 1) - 1)) AS age")
        .selectExpr(
            "crop_type_id",
            "date_add(market_date, age) AS market_date",
            "if(age = 0, quotes, 0) AS quote_count",
            "if(age = 0, low, NULL) AS low_price",
            "if(age = 0, high, NULL) AS high_price",
            "daily_price",
        )
        .selectExpr(
            "*",
            f"avg(daily_price) OVER ({date_window} ROWS {days - 1} PRECEDING) AS moving_average",
        )
    )


def price_correlation(
    spark: SparkSession, source: Source, *, min_months: int = 3
) -> DataFrame:
    """Compute the Pearson correlation of monthly median prices for each pair of crops.

    The correlation is null if either price is constant over the overlapping months. Quotes are aggregated by month
    before the self-join, so its cost scales with the number of crop pairs times their months.
    """
    monthly_medians = materialize(
        compute_monthly_medians(read_table(spark, source, COMMODITY_PRICES))
    )
    left = monthly_medians.selectExpr(
        "month_start", "crop_type_id AS crop_a", "monthly_price AS a"
    )
    right = monthly_medians.selectExpr(
        "month_start", "crop_type_id AS crop_b", "monthly_price AS b"
    )
    both_vary = "min(a) < max(a) AND min(b) < max(b)"
    return summarize(
        salted_join(left, right, ["month_start"], "crop_a", "crop_b").filter(
            "crop_a < crop_b"
        ),
        ["crop_a", "crop_b"],
        "count(*) AS month_count",
        f"if({both_vary}, try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)), NULL) AS correlation",
    ).filter(f"month_count >= {min_months:d}")
