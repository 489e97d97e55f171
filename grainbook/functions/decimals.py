"""Decimal arithmetic that avoids double rounding.

When a product or quotient needs more than 38 digits, Spark reduces its scale to as few as six decimal places. Rounding
that again to a monetary amount is off by one in the last digit for about one value in 200.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits with an optional sign and decimal point, and no exponent.
PLAIN_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def divide_half_up(dividend: str, divisor: str, precision: int, scale: int) -> Column:
    """Divide two decimal columns, rounding the exact quotient half-up to ``scale`` places (at most six).

    The remainder is subtracted first so the division is exact, then used to round the last digit.
    """
    step = f"{divisor} * {10**-scale:.{scale}f}"
    half_step = f"abs({divisor}) * {10**-scale / 2:.{scale + 1}f}"
    remainder = f"({dividend} % ({step}))"
    away_from_zero = (
        f"if(({dividend} < 0) = ({divisor} < 0), 1, -1) * {10**-scale:.{scale}f}"
    )
    result_type = f"decimal({precision},{scale})"
    return F.expr(
        f"""CAST(CAST(({dividend} - {remainder}) / {divisor} AS {result_type})
            + if(abs({remainder}) >= {half_step}, {away_from_zero}, 0) AS {result_type})"""
    )


def payment(bushels: str, price: str, multiplier: str) -> Column:
    """Return bushels * price * multiplier as decimal(19,4), or null on overflow. The multiplier must be at least 1."""
    gross = f"TRY_CAST(try_multiply({bushels}, {price}) AS decimal(22,6))"
    return F.expr(f"TRY_CAST({gross} * {multiplier} AS decimal(19,4))")
