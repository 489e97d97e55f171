"""Measure the selectivity of the database's indexes."""

from pyspark.sql import DataFrame, SparkSession

from grainbook.operators.frames import summarize, union_all
from grainbook.sources.schemas import SOURCE_TABLES
from grainbook.sources.tables import Source, read_table


def index_effectiveness(spark: SparkSession, source: Source) -> DataFrame:
    """Report the selectivity of each declared index, to decide which ones are worth building in the target.

    ``rows_per_search`` is the expected number of rows matching the key of a randomly chosen row. Unlike mean rows per
    key, it exposes skew when there are many rare keys and one hot key with ``largest_key_rows`` rows. Null counts as
    a key.
    """
    return union_all(
        summarize(
            read_table(spark, source, spec), columns, "count(*) AS key_rows"
        ).selectExpr(
            f"'{spec.name}' AS table_name",
            f"'{','.join(columns)}' AS index_columns",
            "coalesce(sum(key_rows), 0) AS row_count",
            "count(*) AS key_count",
            "max(key_rows) AS largest_key_rows",
            "sum(pow(key_rows, 2)) / sum(key_rows) AS rows_per_search",
        )
        for spec in SOURCE_TABLES
        for columns in spec.indexes
    )
