"""Per-table migration jobs. Each job returns what it wrote: every source row with its outcome."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainbook.functions.checks import first_overlong_column
from grainbook.functions.units import register_sql_functions
from grainbook.operators.frames import run_concurrently
from grainbook.plans.migration.screening import (
    accepted,
    load,
    refused,
    screen,
    screened_rows,
)
from grainbook.sources.schemas import (
    COMMODITY_PRICES,
    CROP_TYPES,
    FARM_FIELDS,
    FERTILIZER_STOCK,
    HARVESTS,
    MEMBER_ACCOUNTS,
    SOURCE_TABLES,
    TableSpec,
)
from grainbook.sources.store import TableStore
from grainbook.sources.tables import Source, read_table, read_tables


def migrate_table(
    spark: SparkSession, source: Source, target: str | None, spec: TableSpec
) -> DataFrame:
    """Overwrite a target table and its quarantine table, validating foreign keys against the source's parent tables."""
    parent_specs = [
        table_spec
        for table_spec in SOURCE_TABLES
        if table_spec.name in spec.parents.values()
    ]
    parent_dfs = {
        parent.name: read_table(spark, source, parent) for parent in parent_specs
    }
    store = TableStore(spark, target)
    load(store, spec.name, screen(read_table(spark, source, spec), spec, **parent_dfs))
    return screened_rows(store, spec.name)


def migrate_crop_types(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Migrate crop types, quarantining rows that exceed a column length limit."""
    return migrate_table(spark, source, target, CROP_TYPES)


def migrate_fertilizer_stock(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Migrate fertilizer lots, quarantining rows that exceed a column length limit."""
    return migrate_table(spark, source, target, FERTILIZER_STOCK)


def migrate_member_accounts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Migrate member accounts, quarantining rows that exceed a column length limit or duplicate a member number.

    Among duplicates, the lowest id is kept. A null status defaults to 'Active'; all other values are unchanged.
    ``failed_column`` names the column that failed validation.
    """
    failed_column = F.when(F.col("outcome") == "duplicate", "member_number").otherwise(
        first_overlong_column(MEMBER_ACCOUNTS)
    )
    return migrate_table(spark, source, target, MEMBER_ACCOUNTS).withColumn(
        "failed_column", failed_column
    )


def migrate_fields(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Migrate farm fields, converting their boundaries to little-endian WKB polygons with an SRID.

    Rows that exceed a column length limit, have an invalid polygon, or reference an unknown member or crop are
    quarantined.
    """
    return migrate_table(spark, source, target, FARM_FIELDS).selectExpr(
        "field_id",
        "member_id",
        "field_name",
        "acreage",
        "soil_type",
        "irrigation_type",
        "hex(if(outcome = 'loaded', gps_boundary, target_boundary)) AS boundary_hex",
        "srid",
        "point_count",
        "current_crop_id",
        "created_date",
        "modified_date",
        "outcome",
    )


def migrate_harvests(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Migrate harvests to a table partitioned by harvest year, storing each yield in bushels.

    Rows that exceed a column length limit, overflow the yield column, or reference an unknown field or crop are
    quarantined. Also registers the conversion as the SQL function ``to_bushels`` in the session.
    """
    register_sql_functions(spark)
    return migrate_table(spark, source, target, HARVESTS)


def migrate_commodity_prices(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Incrementally load new quotes, quarantining rows with an overlong market name or an unknown crop.

    The high-water mark is the highest copied ``price_id`` rather than a market date, so late-arriving quotes aren't
    missed. It is written last, and a retry skips rows that the interrupted run already copied. Quotes quarantined by
    ``migrate_database`` stay quarantined; its 'orphan' outcome is reported here as 'no_crop'.
    """
    quotes, crops = read_tables(spark, source, COMMODITY_PRICES, CROP_TYPES)
    store = TableStore(spark, target)
    table_name = COMMODITY_PRICES.name
    table = store[table_name]
    quarantine = store.quarantine(table_name)
    progress = store["commodity_prices_progress"]
    high_water_mark = progress.highest("price_id")
    if high_water_mark is not None:
        quotes = quotes.filter(F.col("price_id") > high_water_mark)

    validated = screen(
        quarantine.unseen(table.unseen(quotes)), COMMODITY_PRICES, crop_types=crops
    )
    run_concurrently(
        spark,
        lambda: table.append(accepted(validated, table_name)),
        lambda: quarantine.append(refused(validated)),
    )
    progress_update = quotes.selectExpr(
        "max(price_id) AS price_id",
        "count(*) AS quotes",
        "localtimestamp() AS copied_at",
    )
    progress.append(progress_update)
    return screened_rows(store, table_name).replace("orphan", "no_crop", "outcome")
