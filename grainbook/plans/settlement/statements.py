"""Statements that break a member's payment down by crop and by field."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainbook.functions.decimals import payment, divide_half_up
from grainbook.operators.frames import summarize
from grainbook.operators.joins import lookup, materialize_for_join
from grainbook.operators.ordering import Ordering
from grainbook.plans.prices.quotes import get_last_quotes_of_year
from grainbook.plans.settlement.rules import (
    MEMBER_YEAR_KEY,
    aggregate_crop_deliveries,
    aggregate_field_deliveries,
    compute_settlements,
    get_settlement_prices,
    with_quality,
)
from grainbook.sources.schemas import COMMODITY_PRICES, FARM_FIELDS, HARVESTS
from grainbook.sources.scratch import materialize
from grainbook.sources.tables import Source, read_tables


def settlement_by_crop(spark: SparkSession, source: Source) -> DataFrame:
    """Compute payments per member, year and crop, using each crop's own average grade and last price of the year."""
    harvests, fields, prices = read_tables(
        spark, source, HARVESTS, FARM_FIELDS, COMMODITY_PRICES
    )
    crop_deliveries = with_quality(
        aggregate_crop_deliveries(aggregate_field_deliveries(harvests, fields))
    )
    last_quotes = materialize_for_join(
        get_last_quotes_of_year(prices).drop("is_year_end")
    )
    return lookup(
        crop_deliveries, last_quotes, ["settlement_year", "crop_type_id"]
    ).select(
        *MEMBER_YEAR_KEY,
        "crop_type_id",
        "total_yield",
        "average_grade",
        "quality_multiplier",
        "price_date",
        "price_per_bushel",
        payment("total_yield", "price_per_bushel", "quality_multiplier").alias(
            "payment"
        ),
    )


def settlement_pro_rata(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each member's annual payment to their fields pro rata by yield, summing exactly to the total.

    Rounding is applied to the cumulative amount in ``field_id`` order rather than to each share. A share is the
    difference between consecutive rounded amounts, so rounding errors do not accumulate.
    """
    harvests, fields, prices = read_tables(
        spark, source, HARVESTS, FARM_FIELDS, COMMODITY_PRICES
    )
    deliveries = materialize(aggregate_field_deliveries(harvests, fields))
    payments = (
        compute_settlements(deliveries, get_settlement_prices(prices))
        .select(*MEMBER_YEAR_KEY, "total_yield", "total_payment")
        .filter("total_payment IS NOT NULL AND total_yield != 0")
    )
    paid_deliveries = lookup(
        deliveries.withColumnRenamed("total_yield", "crop_yield"),
        materialize_for_join(payments),
        MEMBER_YEAR_KEY,
        "inner",
    )
    by_field = summarize(
        paid_deliveries,
        ["field_id", *MEMBER_YEAR_KEY, "total_yield", "total_payment"],
        "CAST(sum(crop_yield) AS decimal(22,2)) AS field_yield",
    )
    running_totals = Ordering.of(fields, "field_id").with_running_total(
        by_field, MEMBER_YEAR_KEY, "field_yield", "yield_so_far"
    )
    weighted = running_totals.selectExpr(
        "*",
        "total_payment * yield_so_far AS including",
        "total_payment * (yield_so_far - field_yield) AS excluding",
    )
    share = divide_half_up("including", "total_yield", 32, 4) - divide_half_up(
        "excluding", "total_yield", 32, 4
    )
    field_payment = share.try_cast("decimal(19,4)").alias("field_payment")
    return weighted.select(
        "field_id", "settlement_year", "member_id", "field_yield", field_payment
    )


def member_top_crop(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member's top crop, which sets their settlement price, and its share of their total yield.

    The lower the share, the more the member's settlement can differ from their per-crop statement.
    """
    deliveries = aggregate_field_deliveries(
        *read_tables(spark, source, HARVESTS, FARM_FIELDS)
    )
    return summarize(
        summarize(
            deliveries,
            ["member_id", "crop_type_id"],
            "CAST(sum(total_yield) AS decimal(22,2)) AS crop_yield",
        ),
        ["member_id"],
        "min_by(crop_type_id, struct(-crop_yield, crop_type_id)) AS top_crop_id",
        "count(*) AS crop_count",
        "max(crop_yield) AS top_crop_yield",
        "CAST(sum(crop_yield) AS decimal(22,2)) AS total_yield",
    ).withColumn(
        "top_crop_share",
        F.expr(
            "try_divide(CAST(top_crop_yield AS double), CAST(total_yield AS double))"
        ),
    )
