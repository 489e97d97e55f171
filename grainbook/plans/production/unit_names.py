"""Normalize unit names that only the source database recognises, so members' yields stay correct after migration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainbook.functions.units import KNOWN_UNITS, bushels, normalize_unit
from grainbook.operators.frames import run_concurrently
from grainbook.sources.schemas import HARVESTS
from grainbook.sources.store import TableStore
from grainbook.sources.tables import Source, read_table


def standardize_harvest_units(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write all harvests with normalized unit names, and return those that had a non-standard unit.

    A unit is 'corrected' if it differs from a standard name only in case and trailing spaces. Any other is 'unknown',
    left unchanged and treated as bushels. The harvests overwrite ``standardized_harvests``, which any job can read
    instead of the source table via the ``standardized`` option. The returned rows overwrite ``harvest_unit_review``.
    """
    harvests = read_table(spark, source, HARVESTS)
    review = (
        harvests.filter(~F.col("unit_type").isin(KNOWN_UNITS))
        .withColumn("new_unit_type", normalize_unit())
        .select(
            "harvest_id",
            "field_id",
            "quantity",
            F.col("unit_type").alias("old_unit_type"),
            "new_unit_type",
            F.expr("if(new_unit_type = unit_type, 'unknown', 'corrected') AS outcome"),
            bushels().alias("old_bushels"),
            bushels(unit="new_unit_type").alias("new_bushels"),
        )
    )
    store = TableStore(spark, target)
    _, saved_review = run_concurrently(
        spark,
        lambda: store["standardized_harvests"].replace(
            harvests.withColumn("unit_type", normalize_unit())
        ),
        lambda: store["harvest_unit_review"].replace(review),
    )
    return saved_review
