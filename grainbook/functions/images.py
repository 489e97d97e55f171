"""CDC row images: a harvest's value columns before or after a change, as a struct or as audit log JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainbook.operators.frames import with_column_once
from grainbook.sources.schemas import (
    HARVEST_VALUES,
    ID,
    TEXT,
    TIME,
    VALUE_COLUMNS,
    ColumnSpec,
)

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
CLOCK_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"

_JSON_PATTERNS = {
    "date": DATE_PATTERN,
    TIME: rf"{DATE_PATTERN}T{CLOCK_PATTERN}(\.[0-9]+)?",
}
_JSON_KINDS = {TEXT: "'STRING'", ID: "'BIGINT', 'DECIMAL(%,0)'"}
_JSON_NUMERIC_KINDS = "'DECIMAL%', 'BIGINT', 'DOUBLE'"
_WRITE_OPTIONS = {
    "ignoreNullFields": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
}
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}


def json_key(column: str) -> str:
    """Return a column's name in the legacy database, e.g. ``CropTypeId`` for ``crop_type_id``."""
    return column.title().replace("_", "")


def values(prefix: str = "") -> Column:
    """Combine the value columns with this prefix into a struct. Struct comparison is null-safe on the fields."""
    return F.expr(
        f"struct({', '.join(f'{prefix}{name} AS {name}' for name in VALUE_COLUMNS)})"
    )


def change_feed_image(side: str) -> Column:
    """Return the change feed's ``old`` or ``new`` image as a struct, or null if it is absent (has no field id)."""
    return F.when(F.expr(f"{side}_field_id IS NOT NULL"), values(f"{side}_"))


def change_type() -> Column:
    """Classify a change as INSERT, UPDATE or DELETE based on which images are present."""
    return F.expr(
        "if(new_field_id IS NULL, 'DELETE', if(old_field_id IS NULL, 'INSERT', 'UPDATE'))"
    )


def image_json(image: str, yield_bushels: Column | None = None) -> Column:
    """Serialize an image and its ``harvest_id`` as a one-object JSON array, omitting nulls; null for a null image."""
    fields = [F.expr("harvest_id AS HarvestId")]
    for name in VALUE_COLUMNS:
        if name == "quantity" and yield_bushels is not None:
            fields.append(yield_bushels.alias("YieldBushels"))
        fields.append(F.expr(f"{image}.{name} AS {json_key(name)}"))
    return F.when(
        F.expr(f"{image} IS NOT NULL"),
        F.to_json(F.array(F.struct(*fields)), _WRITE_OPTIONS),
    )


def _typed(value: str, column: ColumnSpec) -> str:
    """Build SQL that casts a JSON variant to the column's type, yielding null on a type mismatch or failed cast."""
    variant_type = f"schema_of_variant({value})"
    cast_expr = f"TRY_CAST({value} AS {column.type})"
    if column.type in _JSON_PATTERNS:
        return rf"if(CAST({value} AS string) RLIKE r'^{_JSON_PATTERNS[column.type]}\z', {cast_expr}, NULL)"
    return f"if({variant_type} LIKE ANY ({_JSON_KINDS.get(column.type, _JSON_NUMERIC_KINDS)}), {cast_expr}, NULL)"


def _with_single_json_object(df: DataFrame, json_col: str) -> DataFrame:
    """Add ``_object``, the value columns as variants; null unless ``json_col`` is a valid JSON array of one object.

    Spark's parser ignores trailing content after a complete value. To detect it, the input is wrapped in an array and
    followed by a sentinel object containing its hash. The input is accepted only if the sentinel is parsed as the
    second element and the record is not flagged as corrupt.
    """
    wrapped = F.expr(
        f"""concat('{{"sealed":[', {json_col}, ',[{{"FieldId":', xxhash64({json_col}), '}}]]}}')"""
    )
    variant_fields = ", ".join(f"{json_key(name)} variant" for name in VALUE_COLUMNS)
    parsed = F.from_json(
        wrapped,
        f"sealed array<array<struct<{variant_fields}>>>, faulty string",
        _READ_OPTIONS,
    )
    payload = "get(_parsed.sealed, 0)"
    sentinel = "TRY_CAST(get(get(_parsed.sealed, 1), 0).FieldId AS bigint)"
    is_valid = f"_parsed.faulty IS NULL AND {sentinel} = xxhash64({json_col}) AND size({payload}) = 1"
    return df.withColumn("_parsed", parsed).selectExpr(
        *df.columns, f"if({is_valid}, get({payload}, 0), NULL) AS _object"
    )


def with_parsed_image(df: DataFrame, side: str) -> DataFrame:
    """Parse the audit log's ``<side>_value`` into the struct column ``<side>``, which is null for invalid values.

    A valid value is a JSON array of exactly one object, in which each value column's key is missing, null or of the
    column's type. Other keys are ignored.
    """
    field_paths = {
        column: f"_object.{json_key(column.name)}" for column in HARVEST_VALUES
    }
    typed_fields = ", ".join(
        f"{_typed(path, column)} AS {column.name}"
        for column, path in field_paths.items()
    )
    types_match = " AND ".join(
        f"(_typed.{column.name} IS NOT NULL OR {path} IS NULL OR is_variant_null({path}))"
        for column, path in field_paths.items()
    )
    parsed_df = _with_single_json_object(df, f"{side}_value").selectExpr(
        "*", f"struct({typed_fields}) AS _typed"
    )
    valid_image = F.expr(f"if(_object IS NOT NULL AND {types_match}, _typed, NULL)")
    return with_column_once(parsed_df, side, valid_image).drop("_object", "_typed")
