"""Production reports: regional rollups, field rankings and crop rotation history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainbook.functions.decimals import divide_half_up
from grainbook.operators.frames import summarize
from grainbook.operators.joins import lookup
from grainbook.plans.production.yearly import (
    CROP_YEAR_KEY,
    compute_crop_yields,
    get_main_crops,
    compute_yields_per_acre,
)
from grainbook.sources.schemas import FARM_FIELDS, HARVESTS, MEMBER_ACCOUNTS
from grainbook.sources.tables import Source, read_table, read_tables

# Target number of harvests per rollup partition, since a task holds up to four groups per harvest in memory.
HARVESTS_PER_TASK = 200_000


def production_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up production by year, state and crop (level 3), with subtotals (2 and 1) and a grand total (0).

    Distinct field and member counts are exact at every level. Rows are aggregated by field, then by member, then by
    the level's grouping key. Each step counts the previous step's rows, so distinct values are never collected.
    The partition count is based on the number of harvests, as Spark would use the size in bytes before the explode.
    """
    harvests, fields, members = read_tables(
        spark, source, HARVESTS, FARM_FIELDS, MEMBER_ACCOUNTS
    )
    owners = lookup(
        fields.select("field_id", "member_id"),
        members.select("member_id", "state"),
        "member_id",
        "inner",
    )
    yields = compute_crop_yields(
        harvests,
        "count(*) AS loads",
        "sum(moisture_content) AS moisture",
        "count(moisture_content) AS readings",
    )
    num_partitions = max(
        harvests.count() // HARVESTS_PER_TASK + 1,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    yields_with_owners = yields.repartition(num_partitions, "field_id").join(
        owners, "field_id"
    )
    exploded = yields_with_owners.selectExpr("*", "explode(array(0, 1, 2, 3)) AS level")

    group_cols = ["level", "harvest_year", "state", "crop_type_id"]
    rollup_keys = [
        f"if(level >= {depth}, {name}, NULL) AS {name}"
        for depth, name in enumerate(group_cols)
    ]
    sum_exprs = [
        f"sum({name}) AS {name}"
        for name in ("crop_yield", "loads", "moisture", "readings")
    ]
    field_totals = summarize(
        exploded, [*rollup_keys, "member_id", "field_id"], *sum_exprs
    )
    member_totals = summarize(
        field_totals, [*group_cols, "member_id"], *sum_exprs, "count(*) AS fields"
    )
    return summarize(
        member_totals,
        group_cols,
        "sum(loads) AS harvest_count",
        "sum(fields) AS field_count",
        "count(*) AS member_count",
        "CAST(sum(crop_yield) AS decimal(22,2)) AS total_yield",
        "try_divide(CAST(sum(moisture) AS double), sum(readings)) AS average_moisture",
    )


def top_fields_by_crop(
    spark: SparkSession, source: Source, *, places: int = 10
) -> DataFrame:
    """Rank the top fields by yield per acre for each crop and year, with the average over all fields that grew it."""
    yields = compute_yields_per_acre(*read_tables(spark, source, HARVESTS, FARM_FIELDS))
    # Filtering on row_number lets Spark keep only each partition's top rows per group before the shuffle.
    rank_window = Window.partitionBy(*CROP_YEAR_KEY).orderBy(
        F.desc("yield_per_acre"), "field_id"
    )
    top_fields = yields.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= places
    )
    averages = summarize(
        yields,
        CROP_YEAR_KEY,
        "CAST(sum(crop_yield) AS decimal(24,2)) AS bushels",
        "sum(acreage) AS acres",
    ).withColumn("average_per_acre", divide_half_up("bushels", "acres", 28, 6))
    return top_fields.join(averages, CROP_YEAR_KEY).select(
        *CROP_YEAR_KEY,
        "place",
        "field_id",
        "member_id",
        "yield_per_acre",
        "average_per_acre",
    )


def field_crop_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each field's main crop per year, the previous year's crop, and the consecutive years without rotation.

    A year without harvests ends a streak. The window functions process one row per field and year, regardless of
    the number of harvests.
    """
    field_window = "OVER (PARTITION BY field_id ORDER BY harvest_year)"
    field_crop_window = (
        "OVER (PARTITION BY field_id, main_crop_id ORDER BY harvest_year)"
    )
    previous_crop = f"if(lag(harvest_year) {field_window} = harvest_year - 1, lag(main_crop_id) {field_window}, NULL)"
    streak_start = (
        f"max(if(years_since_grown = 1, NULL, harvest_year)) {field_crop_window}"
    )
    history = get_main_crops(read_table(spark, source, HARVESTS)).selectExpr(
        "*", f"{previous_crop} AS previous_crop_id"
    )
    with_gaps = history.selectExpr(
        "*",
        f"harvest_year - lag(harvest_year) {field_crop_window} AS years_since_grown",
    )
    return with_gaps.selectExpr(
        *history.columns,
        f"harvest_year - {streak_start} + 1 AS years_in_a_row",
        "years_since_grown",
    )
