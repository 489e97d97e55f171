"""Parse grade codes and map average grades to quality bonus multipliers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from grainbook.functions.decimals import PLAIN_DECIMAL

# Maps each bonus tier's minimum average grade to its payment multiplier.
QUALITY_TIERS = {90: "1.15", 80: "1.10", 70: "1.05"}


def grade(code: str = "grade_code") -> Column:
    """Parse a grade code as a number; null for letters, free text, exponents and values that overflow decimal(5,2)."""
    return F.expr(
        rf"if({code} RLIKE r'^ *{PLAIN_DECIMAL} *\z', TRY_CAST({code} AS decimal(5,2)), NULL)"
    )


def quality_multiplier(average_grade: str = "average_grade") -> Column:
    """Return the multiplier for the grade's tier, or 1 if the grade is null or below the lowest tier."""
    cases = " ".join(
        f"WHEN {average_grade} >= {minimum} THEN {factor}"
        for minimum, factor in QUALITY_TIERS.items()
    )
    return F.expr(f"CAST(CASE {cases} ELSE 1 END AS decimal(5,3))")
