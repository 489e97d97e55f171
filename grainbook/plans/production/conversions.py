"""Harvest unit conversions, and the error introduced by simplified conversion rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainbook.functions.checks import first_matching_rule
from grainbook.functions.units import (
    KNOWN_UNITS,
    STANDARD_POUNDS_PER_BUSHEL,
    WEIGHT_UNITS,
    bushels,
    from_bushels,
    loose_unit,
    register_sql_functions,
    unrounded_bushels,
)
from grainbook.operators.frames import summarize
from grainbook.operators.joins import lookup
from grainbook.sources.schemas import CROP_TYPES, HARVESTS
from grainbook.sources.tables import Source, read_table, read_tables


def convert_yield_units(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each harvest to bushels, then from bushels to tonnes, hundredweight and kilograms.

    Both steps round to two decimal places, so a round trip may differ slightly from the original quantity. Also
    registers the SQL functions ``to_bushels`` and ``from_bushels`` in the session.
    """
    register_sql_functions(spark)
    harvest_bushels = read_table(spark, source, HARVESTS).select(
        "harvest_id",
        F.col("unit_type").isin(KNOWN_UNITS).alias("known_unit"),
        bushels().alias("bushels"),
    )
    return harvest_bushels.withColumns(
        {unit: from_bushels("bushels", f"'{unit}'") for unit in WEIGHT_UNITS}
    )


def yield_by_crop_factor(spark: SparkSession, source: Source) -> DataFrame:
    """Convert harvests recorded by weight using crop-specific bushel weights, and compare with the standard factors.

    Harvests recorded in bushels, or whose crop has no bushel weight, fall back to the standard conversion.
    """
    harvests, crops = read_tables(spark, source, HARVESTS, CROP_TYPES)
    bushel_weights = crops.select("crop_type_id", "pounds_per_bushel").filter(
        "pounds_per_bushel > 0"
    )
    is_adjusted = (
        F.col("unit_type").isin(WEIGHT_UNITS) & F.col("pounds_per_bushel").isNotNull()
    )
    adjusted_bushels = (
        unrounded_bushels() * STANDARD_POUNDS_PER_BUSHEL / F.col("pounds_per_bushel")
    )
    converted = lookup(harvests, bushel_weights, "crop_type_id").withColumns(
        {
            "standard": bushels(),
            "adjusted": F.when(is_adjusted, adjusted_bushels.cast("decimal(18,2)")),
        }
    )
    return summarize(
        converted,
        ["crop_type_id", "year(harvest_date) AS harvest_year"],
        "count(*) AS harvest_count",
        "count(adjusted) AS adjusted_count",
        "CAST(sum(standard) AS decimal(22,2)) AS standard_bushels",
        "CAST(sum(coalesce(adjusted, standard)) AS decimal(22,2)) AS crop_bushels",
    ).selectExpr(
        "*", "CAST(crop_bushels - standard_bushels AS decimal(22,2)) AS difference"
    )


def collation_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how yields change for each unit spelling when unit names must match exactly.

    The source database ignores case and trailing spaces, so 'Tonnes ' matches tonnes. The target database treats it
    as an unknown unit and defaults to bushels.
    """
    harvests = read_table(spark, source, HARVESTS).withColumn(
        "loose_unit", loose_unit()
    )
    totals = summarize(
        harvests.withColumns({"loose": bushels(unit="loose_unit"), "exact": bushels()}),
        ["unit_type"],
        "count(*) AS harvest_count",
        "CAST(sum(loose) AS decimal(22,2)) AS source_bushels",
        "CAST(sum(exact) AS decimal(22,2)) AS target_bushels",
    )
    match_rules = {
        "both": F.col("unit_type").isin(KNOWN_UNITS),
        "source_only": loose_unit().isin(KNOWN_UNITS),
    }
    return totals.select(
        "unit_type",
        first_matching_rule(match_rules, "neither").alias("recognised"),
        "harvest_count",
        "source_bushels",
        "target_bushels",
        F.expr("CAST(target_bushels - source_bushels AS decimal(22,2)) AS difference"),
    )
