"""Join or union source and migrated harvests for comparison."""

from pyspark.sql import DataFrame

from grainbook.functions.images import values
from grainbook.operators.frames import summarize
from grainbook.operators.joins import lookup


def join_source_and_target(
    harvests: DataFrame, migrated: DataFrame, how: str = "full"
) -> DataFrame:
    """Join on ``harvest_id``, returning it with the ``source`` and ``target`` structs and stored ``yield_bushels``.

    There is one row per migrated row, so an id that was loaded twice appears twice. With ``how="full"``, ids present
    on only one side have a null struct for the other.
    """
    source_values = harvests.select("harvest_id", values().alias("source"))
    target_values = migrated.select(
        "harvest_id", values().alias("target"), "yield_bushels"
    )
    return lookup(target_values, source_values, "harvest_id", how)


def union_source_and_target(harvests: DataFrame, migrated: DataFrame) -> DataFrame:
    """Union the source and target rows with an ``is_source`` flag, for comparisons that don't need a join."""
    source_rows = harvests.selectExpr("*", "true AS is_source")
    return source_rows.unionByName(
        migrated.selectExpr(*harvests.columns, "false AS is_source")
    )


def find_mismatched_rows(harvests: DataFrame, migrated: DataFrame) -> DataFrame:
    """Return the distinct rows, over the columns of ``harvests``, whose source and target counts differ."""
    return summarize(
        union_source_and_target(harvests, migrated),
        harvests.columns,
        "count_if(is_source) AS source_copies",
        "count_if(NOT is_source) AS target_copies",
    ).filter("source_copies != target_copies")
