"""Data quality checks that flag harvests for review before payment."""

from pyspark.sql import DataFrame, SparkSession

from grainbook.functions.checks import first_matching_rule
from grainbook.functions.units import bushels
from grainbook.operators.frames import summarize
from grainbook.operators.joins import lookup, materialize_for_join
from grainbook.operators.ordering import Ordering
from grainbook.plans.production.yearly import CROP_YEAR_KEY, compute_yields_per_acre
from grainbook.sources.schemas import CROP_TYPES, FARM_FIELDS, HARVESTS, VALUE_COLUMNS
from grainbook.sources.scratch import materialize
from grainbook.sources.tables import Source, read_table, read_tables

# Calendar months in each planting season.
SEASONS = {
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
    "Winter": (12, 1, 2),
}


def duplicate_harvests(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate harvests with the original (lowest) id and the double-counted bushels.

    Harvests are duplicates if they match on every column except ``harvest_id`` and ``created_date``.
    """
    dedup_key = ", ".join(
        col_name for col_name in VALUE_COLUMNS if col_name != "created_date"
    )
    harvests = read_table(spark, source, HARVESTS).selectExpr(
        "harvest_id", f"struct({dedup_key}) AS load"
    )
    groups = summarize(
        harvests, ["load"], "min(harvest_id) AS original_id", "count(*) AS copy_count"
    )
    duplicates = lookup(
        harvests, materialize_for_join(groups.filter("copy_count > 1")), "load", "inner"
    ).filter("harvest_id != original_id")
    excess_bushels = bushels("load.quantity", "load.unit_type").alias("excess_bushels")
    return duplicates.select(
        "harvest_id", "original_id", "load.field_id", "copy_count", excess_bushels
    )


def yield_outliers(
    spark: SparkSession, source: Source, *, spreads: int = 3
) -> DataFrame:
    """Flag yield-per-acre outliers within each crop and year, which may indicate a wrong unit or quantity.

    An outlier lies more than ``spreads`` times the interquartile range (IQR) outside the quartiles, which are exact.
    """
    yields = compute_yields_per_acre(*read_tables(spark, source, HARVESTS, FARM_FIELDS))
    yields = materialize(yields.select("field_id", *CROP_YEAR_KEY, "yield_per_acre"))
    quartile_ranks = "array((group_rows + 3) DIV 4, (3 * group_rows + 3) DIV 4)"
    quartiles = summarize(
        Ordering.of(yields, "yield_per_acre").values_at(
            yields, CROP_YEAR_KEY, quartile_ranks
        ),
        CROP_YEAR_KEY,
        "min(yield_per_acre) AS lower_quartile",
        "max(yield_per_acre) AS upper_quartile",
    )
    margin = f"{spreads:d} * (upper_quartile - lower_quartile)"
    direction = first_matching_rule(
        {
            "high": f"yield_per_acre > upper_quartile + {margin}",
            "low": f"yield_per_acre < lower_quartile - {margin}",
        }
    )
    return (
        lookup(yields, materialize_for_join(quartiles), CROP_YEAR_KEY, "inner")
        .select(
            *yields.columns,
            "lower_quartile",
            "upper_quartile",
            direction.alias("direction"),
        )
        .filter("direction IS NOT NULL")
    )


def planting_season_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return harvests whose planting date, inferred from days to maturity, is outside the crop's growing seasons."""
    harvests, crops = read_tables(spark, source, HARVESTS, CROP_TYPES)
    crop_seasons = crops.selectExpr(
        "crop_type_id",
        "days_to_maturity",
        "growing_season",
        "transform(split(growing_season, '/'), season -> lower(trim(season))) AS allowed",
    )
    season = first_matching_rule(
        {name: f"month(planting_date) IN {months}" for name, months in SEASONS.items()}
    )
    return (
        lookup(harvests, crop_seasons, "crop_type_id", "inner")
        .selectExpr("*", "date_sub(harvest_date, days_to_maturity) AS planting_date")
        .withColumn("planting_season", season)
        .filter("NOT array_contains(allowed, lower(planting_season))")
        .select(
            "harvest_id",
            "field_id",
            "crop_type_id",
            "planting_date",
            "planting_season",
            "growing_season",
        )
    )
