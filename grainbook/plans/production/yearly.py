"""Yields per field, crop and year: the base aggregates for rankings, histories and forecasts."""

from pyspark.sql import DataFrame

from grainbook.functions.units import bushels
from grainbook.operators.frames import summarize

CROP_YEAR_KEY = ["crop_type_id", "harvest_year"]


def compute_crop_yields(harvests: DataFrame, *extra_aggs: str) -> DataFrame:
    """Sum bushels per field, crop and harvest year as ``crop_yield``."""
    return summarize(
        harvests.withColumn("bushels", bushels()),
        ["field_id", "crop_type_id", "year(harvest_date) AS harvest_year"],
        "CAST(sum(bushels) AS decimal(22,2)) AS crop_yield",
        *extra_aggs,
    )


def get_main_crops(harvests: DataFrame) -> DataFrame:
    """Return the crop with the most bushels per field and year, breaking ties by lowest crop id."""
    return summarize(
        compute_crop_yields(harvests),
        ["field_id", "harvest_year"],
        "min_by(crop_type_id, struct(-crop_yield, crop_type_id)) AS main_crop_id",
        "max(crop_yield) AS main_crop_yield",
    )


def compute_yields_per_acre(harvests: DataFrame, fields: DataFrame) -> DataFrame:
    """Join crop yields to fields with positive acreage, adding the member and ``yield_per_acre`` to six decimals."""
    fields_with_acreage = fields.filter("acreage > 0").select(
        "field_id", "member_id", "acreage"
    )
    # A dividend of scale 5 makes Spark divide at scale 16, enough to round like the exact quotient for any acreage.
    per_acre_expr = "CAST(CAST(crop_yield AS decimal(25,5)) / acreage AS decimal(28,6)) AS yield_per_acre"
    return (
        compute_crop_yields(harvests)
        .join(fields_with_acreage, "field_id")
        .selectExpr("*", per_acre_expr)
    )
