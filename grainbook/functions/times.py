"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

Spark's ``date_trunc``, ``date_format`` and ``unix_timestamp`` interpret these in the session time zone and shift values
that fall in a daylight saving gap. The functions here are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: str, end: str) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return F.expr(f"CAST(({end}) - ({start}) AS decimal(18,6))")


def epoch_seconds(timestamp: str) -> Column:
    return seconds_between("TIMESTAMP_NTZ '1970-01-01 00:00:00'", timestamp)


def truncate_to_hour(timestamp: str) -> Column:
    return F.expr(
        f"CAST(CAST({timestamp} AS date) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp}))"
    )


def format_timestamp(timestamp: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS``, truncated to milliseconds."""
    text = f"CAST({timestamp} AS string)"
    return F.expr(f"rpad(if(contains({text}, '.'), {text}, {text} || '.'), 23, '0')")
