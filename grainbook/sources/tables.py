"""Read source tables and validate them against their declared schemas.

A source is a directory that holds each table as ``<name>.parquet``, either a single file or a directory of files. Every
job also accepts an ``Inputs`` instead, to override the location of individual tables.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from grainbook.functions.units import normalize_unit
from grainbook.operators.frames import union_all
from grainbook.sources import folders
from grainbook.sources.footers import SchemaGroup, group_files_by_schema
from grainbook.sources.schemas import (
    COMMODITY_PRICES,
    HARVEST_CHANGES,
    HARVESTS,
    MEMBER_UPDATES,
    MIGRATED_HARVESTS,
    SOURCE_TABLES,
    TableSpec,
)
from grainbook.sources.store import TableStore
from grainbook.sources.stored import StoredTable

# Stored types that can be safely upcast to each declared type. The legacy database uses 32-bit IDs.
_NARROWER_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
}

# Metadata columns that merges add to the files of the target harvests table.
_MERGE_COLUMNS = ("last_change_id", "_deleted")


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table or has an incompatible type."""


def _option(help_text: str, default: bool | None = None):
    return field(default=default, kw_only=True, metadata={"help": help_text})


@dataclass(frozen=True)
class Inputs:
    """A source directory with optional per-table overrides."""

    folder: str
    prices: str | None = _option("folder that holds commodity_prices")
    feeds: str | None = _option("folder that holds harvest_changes and member_updates")
    standardized: str | None = _option(
        "target of standardize_harvest_units, whose table is taken as the harvests"
    )
    loose_units: bool = _option(
        "match units whatever their case and trailing spaces, in the feed too", False
    )
    migrated: str | None = _option(
        "target of migrate_database to check instead of the trial load: its harvests are taken as migrated_harvests, "
        "its other tables as the source's, and the harvests in its quarantine are not expected to be there"
    )

    @classmethod
    def of(cls, source: "Source") -> "Inputs":
        return source if isinstance(source, cls) else cls(str(source))

    def folder_of(self, spec: TableSpec) -> str:
        overrides = {
            COMMODITY_PRICES: self.prices,
            HARVEST_CHANGES: self.feeds,
            MEMBER_UPDATES: self.feeds,
        }
        return overrides.get(spec) or self.folder

    def with_units_matched(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        unit_columns = {
            HARVESTS: ["unit_type"],
            HARVEST_CHANGES: ["old_unit_type", "new_unit_type"],
        }.get(spec)
        return (
            df.withColumns({name: normalize_unit(name) for name in unit_columns})
            if unit_columns and self.loose_units
            else df
        )


Source = str | Inputs


def resolve_column_names(stored_names: list[str], spec: TableSpec) -> dict[str, str]:
    """Map declared to stored column names, ignoring case and underscores (``gps_boundary`` matches ``GPSBoundary``)."""
    by_normalized_name = {name.replace("_", "").lower(): name for name in stored_names}
    column_mapping = {
        name: (
            name
            if name in stored_names
            else by_normalized_name.get(name.replace("_", ""))
        )
        for name in spec.names
    }
    missing = [
        name for name, stored_name in column_mapping.items() if stored_name is None
    ]
    if missing:
        raise SchemaMismatch(f"{spec.name} lacks the columns {', '.join(missing)}")
    return column_mapping


def _build_cast_exprs(schema: StructType, spec: TableSpec) -> list[str]:
    """Build SQL casts for the declared columns. Raise ``SchemaMismatch`` if one is missing or incompatible."""
    column_mapping = resolve_column_names(schema.names, spec)
    for column in spec.columns:
        stored_type = schema[column_mapping[column.name]].dataType.simpleString()
        if stored_type not in (column.type, *_NARROWER_TYPES.get(column.type, ())):
            raise SchemaMismatch(
                f"{spec.name}.{column.name} is {stored_type}, but is declared {column.type}"
            )
    return [
        f"CAST(`{column_mapping[column.name]}` AS {column.type}) AS {column.name}"
        for column in spec.columns
    ]


def _matches_spec(schema: StructType, spec: TableSpec) -> bool:
    return [(c.name, c.dataType.simpleString()) for c in schema] == [
        (c.name, c.type) for c in spec.columns
    ]


def conform_to_spec(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns in order, with snake_case names. Raise if one is missing or incompatible."""
    return (
        df
        if _matches_spec(df.schema, spec)
        else df.selectExpr(*_build_cast_exprs(df.schema, spec))
    )


def validate_file_schemas(schema_groups: list[SchemaGroup], spec: TableSpec) -> None:
    """Raise ``SchemaMismatch``, naming the file, if any file lacks a declared column or has an incompatible type."""
    for schema, files in schema_groups:
        try:
            _build_cast_exprs(schema, spec)
        except SchemaMismatch as exc:
            raise SchemaMismatch(
                f"{exc} ({len(files)} of its files, first {files[0]})"
            ) from None


def _table_path(inputs: Inputs, spec: TableSpec) -> str:
    return f"{inputs.folder_of(spec)}/{spec.name}.parquet"


def _read_with_declared_schema(
    spark: SparkSession, path: str, spec: TableSpec
) -> DataFrame:
    if not folders.exists(spark, path):
        raise FileNotFoundError(path)
    return spark.read.schema(spec.ddl).parquet(folders.as_pattern(path))


def _read_files(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read and conform files to ``spec``, using their own schemas where column names, order or type widths differ."""
    df = _read_with_declared_schema(spark, path, spec)
    schema_groups = group_files_by_schema(spark, df.inputFiles())
    if all(_matches_spec(schema, spec) for schema, _ in schema_groups):
        return df
    # Setting basePath lets Spark discover partition columns from directory names.
    read_options = (
        {}
        if schema_groups[0].files[0].endswith(f"/{spec.name}.parquet")
        else {"basePath": path}
    )
    group_dfs = [
        spark.read.schema(schema)
        .options(**read_options)
        .parquet(*map(folders.as_pattern, files))
        for schema, files in schema_groups
    ]
    validate_file_schemas(
        [
            SchemaGroup(group_df.schema, files)
            for group_df, (_, files) in zip(group_dfs, schema_groups)
        ],
        spec,
    )
    return union_all(conform_to_spec(group_df, spec) for group_df in group_dfs)


def read_stored(table: StoredTable, spec: TableSpec) -> DataFrame:
    """Read the declared columns of a job's output table, after validating the schema of every file."""
    df = table.read()
    validate_file_schemas(group_files_by_schema(table.spark, df.inputFiles()), spec)
    return conform_to_spec(df, spec)


def get_schema_groups(
    spark: SparkSession, source: Source, spec: TableSpec, skip_unreadable: bool = False
) -> list[SchemaGroup]:
    """Return the table's files grouped by their physical schema."""
    inputs = Inputs.of(source)
    if spec == MIGRATED_HARVESTS and inputs.migrated:
        schema_groups = group_files_by_schema(
            spark, TableStore(spark, inputs.migrated)[HARVESTS.name].read().inputFiles()
        )
        return [
            SchemaGroup(
                StructType([c for c in schema if c.name not in _MERGE_COLUMNS]), files
            )
            for schema, files in schema_groups
        ]
    return group_files_by_schema(
        spark,
        _read_with_declared_schema(spark, _table_path(inputs, spec), spec).inputFiles(),
        skip_unreadable,
    )


def read_table(spark: SparkSession, source: Source, spec: TableSpec) -> DataFrame:
    """Read a table with exactly its declared columns. Raise if any file lacks one or has an incompatible type."""
    inputs = Inputs.of(source)
    target_store = TableStore(spark, inputs.migrated) if inputs.migrated else None
    if (
        target_store
        and spec != HARVESTS
        and spec in (*SOURCE_TABLES, MIGRATED_HARVESTS)
    ):
        return read_stored(
            target_store[HARVESTS.name if spec == MIGRATED_HARVESTS else spec.name],
            spec,
        )
    if spec == HARVESTS and inputs.standardized:
        df = read_stored(
            TableStore(spark, inputs.standardized)["standardized_harvests"], spec
        )
    else:
        df = inputs.with_units_matched(
            _read_files(spark, _table_path(inputs, spec), spec), spec
        )
    if target_store and spec == HARVESTS:
        df = df.join(target_store.quarantine(spec.name).read(), spec.key, "left_anti")
    return df


def read_tables(
    spark: SparkSession, source: Source, *specs: TableSpec
) -> list[DataFrame]:
    return [read_table(spark, source, spec) for spec in specs]
