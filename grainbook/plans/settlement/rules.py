"""Payment rules, applied across all members and years.

A member's annual payment is total bushels * price * a quality multiplier based on their average grade. The price is
the quote for their top crop (highest total yield across all years) on the year's last market day. If that crop has
no quote on that day, there is no payment.

Harvests are pre-aggregated per field before the join to fields, and per member before any window function. Each
member's window partition therefore has one row per year and crop, regardless of skew in harvests or fields.
"""

from pyspark.sql import DataFrame

from grainbook.functions.decimals import payment
from grainbook.functions.grades import grade, quality_multiplier
from grainbook.functions.units import bushels
from grainbook.operators.frames import summarize
from grainbook.operators.joins import lookup, materialize_for_join
from grainbook.plans.prices.quotes import get_last_quotes_of_year

MEMBER_YEAR_KEY = ["member_id", "settlement_year"]
SETTLEMENT_COLUMNS = [
    *MEMBER_YEAR_KEY,
    "total_yield",
    "average_grade",
    "quality_multiplier",
    "top_crop_id",
    "price_per_bushel",
    "total_payment",
]

# Additive measures that roll up from field to crop to year.
_ROLLUP_AGGREGATES = (
    "CAST(sum(total_yield) AS decimal(22,2)) AS total_yield",
    "CAST(sum(grade_sum) AS decimal(18,2)) AS grade_sum",
    "sum(graded_count) AS graded_count",
    "sum(bad_grades) AS bad_grades",
    "sum(harvest_count) AS harvest_count",
)


def aggregate_field_deliveries(harvests: DataFrame, fields: DataFrame) -> DataFrame:
    """Aggregate yield and grade metrics per known field, year and crop, reusing ``yield_bushels`` if it exists."""
    if "yield_bushels" not in harvests.columns:
        harvests = harvests.withColumn("yield_bushels", bushels())
    return summarize(
        harvests.withColumn("grade", grade()),
        ["field_id", "year(harvest_date) AS settlement_year", "crop_type_id"],
        "coalesce(sum(yield_bushels), 0) AS total_yield",
        # The highest decimal precision that Spark can still sum as an unscaled long.
        "sum(CAST(grade AS decimal(8,2))) AS grade_sum",
        "count(grade) AS graded_count",
        "count(grade_code) - count(grade) AS bad_grades",
        "count(*) AS harvest_count",
    ).join(fields.select("field_id", "member_id"), "field_id")


def aggregate_crop_deliveries(deliveries: DataFrame) -> DataFrame:
    """Roll up the output of ``aggregate_field_deliveries`` by member, year and crop."""
    return summarize(
        deliveries, [*MEMBER_YEAR_KEY, "crop_type_id"], *_ROLLUP_AGGREGATES
    )


def with_quality(deliveries: DataFrame) -> DataFrame:
    """Add ``average_grade``, rounded to two decimal places, and the ``quality_multiplier`` for that rounded value."""
    graded = deliveries.selectExpr(
        "*",
        "CAST(try_divide(grade_sum, graded_count) AS decimal(5,2)) AS average_grade",
    )
    return graded.withColumn("quality_multiplier", quality_multiplier())


def get_settlement_prices(prices: DataFrame) -> DataFrame:
    """Return year-end prices keyed by ``settlement_year`` and ``top_crop_id``."""
    year_end_quotes = get_last_quotes_of_year(prices).filter("is_year_end")
    return materialize_for_join(
        year_end_quotes.selectExpr(
            "settlement_year", "crop_type_id AS top_crop_id", "price_per_bushel"
        )
    )


def compute_settlements(deliveries: DataFrame, year_end_prices: DataFrame) -> DataFrame:
    """Compute one settlement row per member and year with harvests.

    Takes the outputs of ``aggregate_field_deliveries`` and ``get_settlement_prices``. Returns ``SETTLEMENT_COLUMNS``
    plus ``harvest_count`` and ``bad_grades``, the number of invalid grade codes.
    """
    top_crop_sql = "first(crop_type_id) OVER (PARTITION BY member_id ORDER BY lifetime_yield DESC, crop_type_id)"
    by_crop = (
        aggregate_crop_deliveries(deliveries)
        # Repartition once so both windows and the following aggregation share a single shuffle.
        .repartition("member_id")
        .selectExpr(
            "*",
            "sum(total_yield) OVER (PARTITION BY member_id, crop_type_id) AS lifetime_yield",
        )
        .selectExpr("*", f"{top_crop_sql} AS top_crop_id")
    )
    by_year = summarize(by_crop, [*MEMBER_YEAR_KEY, "top_crop_id"], *_ROLLUP_AGGREGATES)
    return (
        with_quality(
            lookup(by_year, year_end_prices, ["settlement_year", "top_crop_id"])
        )
        .withColumn(
            "total_payment",
            payment("total_yield", "price_per_bushel", "quality_multiplier"),
        )
        .select(*SETTLEMENT_COLUMNS, "harvest_count", "bad_grades")
    )


def compare_settlements(
    old_settlements: DataFrame, new_settlements: DataFrame
) -> DataFrame:
    """Full outer join two sets of settlements on member and year as ``old`` and ``new`` structs, null if unmatched.

    ``difference`` is the new payment minus the old, treating nulls as 0.
    """
    before = old_settlements.selectExpr(*MEMBER_YEAR_KEY, "struct(*) AS old")
    after = new_settlements.selectExpr(*MEMBER_YEAR_KEY, "struct(*) AS new")
    return before.join(after, MEMBER_YEAR_KEY, "full").selectExpr(
        "*",
        "CAST(coalesce(new.total_payment, 0) - coalesce(old.total_payment, 0) AS decimal(20,4)) AS difference",
    )
