"""Count active members based on their harvest deliveries."""

from pyspark.sql import DataFrame, SparkSession

from grainbook.operators.frames import summarize
from grainbook.sources.schemas import FARM_FIELDS, HARVESTS
from grainbook.sources.tables import Source, read_tables

# Sketches of 2 ** 14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def active_members_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct members with deliveries in each month and in the trailing twelve months.

    One HyperLogLog sketch is built per month. The twelve-month counts merge those sketches instead of
    re-aggregating the harvests.
    """
    harvests, fields = read_tables(spark, source, HARVESTS, FARM_FIELDS)
    by_field = summarize(
        harvests,
        ["field_id", "trunc(harvest_date, 'month') AS month"],
        "count(*) AS loads",
    )
    monthly_sketches = summarize(
        by_field.join(fields.select("field_id", "member_id"), "field_id"),
        ["month"],
        "sum(loads) AS loads",
        f"hll_sketch_agg(member_id, {_SKETCH_BITS}) AS members",
    )
    return summarize(
        monthly_sketches.selectExpr("*", "explode(sequence(0, 11)) AS age"),
        ["add_months(month, age) AS month_start"],
        "sum(loads) FILTER (WHERE age = 0) AS harvest_count",
        "max(hll_sketch_estimate(members)) FILTER (WHERE age = 0) AS members_month",
        "hll_sketch_estimate(hll_union_agg(members)) AS members_year",
    ).filter("harvest_count IS NOT NULL")
