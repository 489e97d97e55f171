"""Build data-skipping predicates that limit the scan of a sorted table to a batch's key ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainbook.operators.frames import summarize

MAX_RANGES = 128

_SLOTS = 8192


def _in_ranges_sql(key: str, ranges: list[tuple[int, int]]) -> str:
    if len(ranges) == 1:
        return f"{key} >= {ranges[0][0]} AND {key} <= {ranges[0][1]}"
    mid = len(ranges) // 2
    return f"({_in_ranges_sql(key, ranges[:mid])}) OR ({_in_ranges_sql(key, ranges[mid:])})"


def key_range_predicate(batch: DataFrame, key: str) -> Column:
    """Build a predicate that covers every value of the batch's integer key and enables Parquet page skipping.

    The predicate has at most ``MAX_RANGES`` ranges, chosen to exclude the widest gaps between keys. It admits false
    positives when the keys are too scattered for that many ranges, so the filtered rows must still be joined with the
    batch.
    """
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    bucket_expr = f"shiftright({key}, {((max_key - min_key) // _SLOTS).bit_length()})"
    bucket_bounds = summarize(
        batch.dropna(subset=key), [bucket_expr], f"min({key})", f"max({key})"
    )
    _, bucket_mins, bucket_maxes = zip(*sorted(bucket_bounds.collect()))
    widest_gaps = sorted(
        zip(bucket_maxes, bucket_mins[1:]), key=lambda gap: gap[0] - gap[1]
    )[: MAX_RANGES - 1]
    bounds = [
        min_key,
        *(bound for gap in sorted(widest_gaps) for bound in gap),
        max_key,
    ]
    return F.expr(_in_ranges_sql(key, list(zip(bounds[::2], bounds[1::2]))))
