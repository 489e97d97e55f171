"""Strict parsing and type casting for CSV lines.

Spark's CSV reader tolerates unclosed quotes and malformed numbers, but a load must reject such lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from grainbook.functions.decimals import PLAIN_DECIMAL
from grainbook.functions.images import CLOCK_PATTERN, DATE_PATTERN
from grainbook.sources.schemas import ID, TEXT, TIME

# A quoted, unquoted or empty field. Possessive quantifiers prevent backtracking, so matching takes linear time.
_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|'
_TYPE_PATTERNS = {
    ID: "[+-]?[0-9]++",
    "date": DATE_PATTERN,
    TIME: rf"{DATE_PATTERN} {CLOCK_PATTERN}\.[0-9]{{3}}",
}


def split_line(line: str, num_fields: int) -> Column:
    """Split a line into an array of fields, keeping quotes; null unless it is exactly ``num_fields`` valid fields."""
    terminated = f"concat({line}, ',')"
    return F.expr(
        rf"if({terminated} RLIKE r'^(?:(?:{_FIELD_PATTERN}),){{{num_fields}}}\z', regexp_extract_all({terminated}, r'({_FIELD_PATTERN}),'), NULL)"
    )


def unquote(field: str) -> Column:
    """Unquote and unescape a field from ``split_line``, returning null if it is empty."""
    unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return F.expr(f"""nullif(if(startswith({field}, '"'), {unescaped}, {field}), '')""")


def strict_cast(text: str, column_type: str) -> Column:
    """Cast text to an id, decimal, date or timestamp, returning null if it is malformed or out of range."""
    if column_type == TEXT:
        return F.expr(text)
    pattern = _TYPE_PATTERNS.get(column_type, PLAIN_DECIMAL)
    return F.expr(
        rf"if({text} RLIKE r'^{pattern}\z', TRY_CAST({text} AS {column_type}), NULL)"
    )
