"""Convert harvest quantities to and from bushels."""

from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Bushels per unit of weight, assuming the standard bushel weight. Any other unit is treated as bushels.
BUSHELS_PER_UNIT = {
    "tonnes": "36.7437",
    "hundredweight": "1.667",
    "kilograms": "0.0367437",
}
STANDARD_POUNDS_PER_BUSHEL = 60

WEIGHT_UNITS = list(BUSHELS_PER_UNIT)
KNOWN_UNITS = ["bushels", *WEIGHT_UNITS]

# Multiplying by the reciprocal is faster than decimal division and rounds the same here: at 21 decimal places the
# error is below 1e-9 for any amount, and no exact quotient is within 1e-8 of a rounding midpoint at scale 2.
_UNITS_PER_BUSHEL = {
    unit: f"{1 / Decimal(factor):.21f}" for unit, factor in BUSHELS_PER_UNIT.items()
}


def _conversion_sql(
    amount: str,
    unit: str,
    factors: dict[str, str],
    result_type: str,
    cast: str = "CAST",
) -> str:
    """Build SQL that multiplies the amount by the unit's conversion factor, rounding half-up to ``result_type``."""
    cases = " ".join(
        f"WHEN '{name}' THEN {cast}(({amount}) * {factor} AS {result_type})"
        for name, factor in factors.items()
    )
    return f"CASE {unit} {cases} ELSE {cast}({amount} AS {result_type}) END"


def _to_bushels(quantity: str, unit: str) -> str:
    return _conversion_sql(quantity, unit, BUSHELS_PER_UNIT, "decimal(14,2)")


def _from_bushels(amount: str, unit: str) -> str:
    return _conversion_sql(
        f"CAST({amount} AS decimal(14,2))", unit, _UNITS_PER_BUSHEL, "decimal(16,2)"
    )


def bushels(quantity: str = "quantity", unit: str = "unit_type") -> Column:
    """Convert a quantity to bushels as decimal(14,2), which no quantity overflows. Unit names must match exactly."""
    return F.expr(_to_bushels(quantity, unit))


def unrounded_bushels(quantity: str = "quantity", unit: str = "unit_type") -> Column:
    return F.expr(_conversion_sql(quantity, unit, BUSHELS_PER_UNIT, "decimal(22,9)"))


def stored_yield(quantity: str = "quantity", unit: str = "unit_type") -> Column:
    """Convert a quantity to bushels in the harvests table's column type, returning null on overflow."""
    return F.expr(
        _conversion_sql(
            quantity, unit, BUSHELS_PER_UNIT, "decimal(12,2)", cast="TRY_CAST"
        )
    )


def from_bushels(amount: str, unit: str) -> Column:
    """Convert bushels to another unit, rounded to two decimal places."""
    return F.expr(_from_bushels(amount, unit))


def loose_unit(unit: str = "unit_type") -> Column:
    """Lowercase a unit name (ASCII only) and trim trailing spaces to match the legacy database's collation."""
    return F.expr(
        f"translate(rtrim({unit}), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def normalize_unit(unit: str = "unit_type") -> Column:
    """Return the canonical unit name under the legacy database's collation, leaving unknown units unchanged."""
    return F.when(loose_unit(unit).isin(KNOWN_UNITS), loose_unit(unit)).otherwise(
        F.col(unit)
    )


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``to_bushels(quantity, unit_type)`` and ``from_bushels(bushels, unit_type)`` as temporary SQL functions.

    Spark inlines them into the calling query, so they cost no more than the column expressions above.
    """
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION to_bushels(quantity decimal(12,2), unit_type string)
        RETURNS decimal(14,2) RETURN {_to_bushels("quantity", "unit_type")}"""
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION from_bushels(bushels decimal(14,2), unit_type string)
        RETURNS decimal(16,2) RETURN {_from_bushels("bushels", "unit_type")}"""
    )
