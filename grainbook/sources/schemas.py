"""Schemas of the cooperative's tables, including the constraints declared in its database.

File storage enforces none of these constraints. They are defined once here, and the migration and validation jobs
derive their checks from them.
"""

from dataclasses import dataclass, replace

ID = "bigint"
TEXT = "string"
TIME = "timestamp_ntz"
QUANTITY = "decimal(12,2)"
MEASURE = "decimal(5,2)"
MONEY = "decimal(19,4)"


@dataclass(frozen=True)
class ColumnSpec:
    """Column definition. ``length`` is in code points, and ``parent`` is the table referenced by a foreign key."""

    name: str
    type: str
    required: bool = False
    length: int | None = None
    parent: str | None = None
    unique: bool = False
    default: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """Table definition. The first column is the declared primary key."""

    name: str
    columns: tuple[ColumnSpec, ...]
    indexes: tuple[tuple[str, ...], ...] = ()

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column.name} {column.type}" for column in self.columns)

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.columns if column.required]

    @property
    def unique(self) -> list[str]:
        return [self.key, *(column.name for column in self.columns if column.unique)]

    @property
    def lengths(self) -> dict[str, int]:
        return {column.name: column.length for column in self.columns if column.length}

    @property
    def parents(self) -> dict[str, str]:
        return {column.name: column.parent for column in self.columns if column.parent}

    @property
    def defaults(self) -> dict[str, str]:
        return {
            column.name: column.default for column in self.columns if column.default
        }


def _as_feed_columns(
    columns: tuple[ColumnSpec, ...], prefix: str = ""
) -> list[ColumnSpec]:
    """Return column specs for a change feed, keeping types and lengths but dropping all other constraints."""
    return [
        ColumnSpec(prefix + column.name, column.type, length=column.length)
        for column in columns
    ]


CROP_TYPES = TableSpec(
    "crop_types",
    (
        ColumnSpec("crop_type_id", ID, required=True),
        ColumnSpec("name", TEXT, required=True, length=100),
        ColumnSpec("growing_season", TEXT, required=True, length=50),
        ColumnSpec("days_to_maturity", "int", required=True),
        ColumnSpec("min_temperature", MEASURE),
        ColumnSpec("max_temperature", MEASURE),
        ColumnSpec("water_requirement", TEXT, length=20),
        ColumnSpec("pounds_per_bushel", MEASURE),
        ColumnSpec("created_date", TIME),
        ColumnSpec("modified_date", TIME),
    ),
    indexes=(("name",), ("growing_season",)),
)

ACCOUNT_VALUES = (
    ColumnSpec("member_number", TEXT, required=True, length=20, unique=True),
    ColumnSpec("first_name", TEXT, required=True, length=50),
    ColumnSpec("last_name", TEXT, required=True, length=50),
    ColumnSpec("email", TEXT, length=100),
    ColumnSpec("phone_number", TEXT, length=20),
    ColumnSpec("address", TEXT, length=200),
    ColumnSpec("city", TEXT, length=50),
    ColumnSpec("state", TEXT, length=2),
    ColumnSpec("zip_code", TEXT, length=10),
    ColumnSpec("membership_date", "date", required=True),
    ColumnSpec("status", TEXT, length=20, default="Active"),
)
ACCOUNT_COLUMNS = [column.name for column in ACCOUNT_VALUES]

MEMBER_ACCOUNTS = TableSpec(
    "member_accounts",
    (
        ColumnSpec("member_id", ID, required=True),
        *ACCOUNT_VALUES,
        ColumnSpec("created_date", TIME),
        ColumnSpec("modified_date", TIME),
    ),
    indexes=(("member_number",), ("last_name", "first_name")),
)

FARM_FIELDS = TableSpec(
    "farm_fields",
    (
        ColumnSpec("field_id", ID, required=True),
        ColumnSpec("member_id", ID, required=True, parent="member_accounts"),
        ColumnSpec("field_name", TEXT, required=True, length=100),
        ColumnSpec("acreage", "decimal(10,2)", required=True),
        ColumnSpec("soil_type", TEXT, length=50),
        ColumnSpec("irrigation_type", TEXT, length=50),
        ColumnSpec("gps_boundary", "binary"),
        ColumnSpec("current_crop_id", ID, parent="crop_types"),
        ColumnSpec("created_date", TIME),
        ColumnSpec("modified_date", TIME),
    ),
    indexes=(("member_id",), ("current_crop_id",)),
)

HARVEST_VALUES = (
    ColumnSpec("field_id", ID, required=True, parent="farm_fields"),
    ColumnSpec("crop_type_id", ID, required=True, parent="crop_types"),
    ColumnSpec("harvest_date", "date", required=True),
    ColumnSpec("quantity", QUANTITY, required=True),
    ColumnSpec("unit_type", TEXT, required=True, length=20),
    ColumnSpec("moisture_content", MEASURE),
    ColumnSpec("grade_code", TEXT, length=10),
    ColumnSpec("created_date", TIME),
)
VALUE_COLUMNS = [column.name for column in HARVEST_VALUES]

HARVESTS = TableSpec(
    "harvests",
    (ColumnSpec("harvest_id", ID, required=True), *HARVEST_VALUES),
    indexes=(("field_id",), ("harvest_date",)),
)

COMMODITY_PRICES = TableSpec(
    "commodity_prices",
    (
        ColumnSpec("price_id", ID, required=True),
        ColumnSpec("crop_type_id", ID, required=True, parent="crop_types"),
        ColumnSpec("market_date", "date", required=True),
        ColumnSpec("price_per_bushel", MONEY, required=True),
        ColumnSpec("market_name", TEXT, length=100),
        ColumnSpec("created_date", TIME),
    ),
    indexes=(("crop_type_id", "market_date"),),
)

FERTILIZER_STOCK = TableSpec(
    "fertilizer_stock",
    (
        ColumnSpec("stock_id", ID, required=True),
        ColumnSpec("product_name", TEXT, required=True, length=100),
        ColumnSpec("manufacturer_name", TEXT, length=100),
        ColumnSpec("quantity_on_hand", QUANTITY, required=True),
        ColumnSpec("unit", TEXT, required=True, length=20),
        ColumnSpec("cost_per_unit", MONEY, required=True),
        ColumnSpec("reorder_level", QUANTITY),
        ColumnSpec("last_restock_date", "date"),
        ColumnSpec("expiration_date", "date"),
        ColumnSpec("created_date", TIME),
    ),
    indexes=(("product_name",),),
)

ROTATION_RULES = TableSpec(
    "rotation_rules",
    (
        ColumnSpec("rule_id", ID, required=True),
        ColumnSpec("last_crop_id", ID, required=True, parent="crop_types"),
        ColumnSpec("soil_type", TEXT),
        ColumnSpec("next_crop_id", ID, required=True, parent="crop_types"),
        ColumnSpec("score", "int", required=True),
    ),
)

HARVEST_CHANGES = TableSpec(
    "harvest_changes",
    (
        ColumnSpec("change_id", ID, required=True),
        ColumnSpec("statement_id", ID, required=True),
        ColumnSpec("harvest_id", ID, required=True),
        ColumnSpec("changed_by", TEXT, required=True),
        ColumnSpec("changed_at", TIME, required=True),
        ColumnSpec("captured_at", TIME, required=True),
        *_as_feed_columns(HARVEST_VALUES, "old_"),
        *_as_feed_columns(HARVEST_VALUES, "new_"),
    ),
)

MEMBER_UPDATES = TableSpec(
    "member_updates",
    (
        ColumnSpec("update_id", ID, required=True),
        ColumnSpec("extracted_at", TIME, required=True),
        ColumnSpec("member_id", ID),
        ColumnSpec("is_deleted", "boolean", required=True),
        *_as_feed_columns(ACCOUNT_VALUES),
        ColumnSpec("modified_date", TIME),
    ),
)

LEGACY_AUDIT_LOG = TableSpec(
    "legacy_audit_log",
    (
        ColumnSpec("audit_id", ID, required=True),
        ColumnSpec("harvest_id", ID, required=True),
        ColumnSpec("change_type", TEXT, required=True),
        ColumnSpec("changed_by", TEXT, required=True),
        ColumnSpec("change_date", TIME, required=True),
        ColumnSpec("old_value", TEXT),
        ColumnSpec("new_value", TEXT),
    ),
)

HARVEST_EXPORT_LINES = TableSpec(
    "harvest_export_lines",
    (
        ColumnSpec("line_id", ID, required=True),
        ColumnSpec("file_name", TEXT, required=True),
        ColumnSpec("line_no", "int", required=True),
        ColumnSpec("line_text", TEXT, required=True),
    ),
)

# The target schema adds each harvest's yield after its unit column, and the SRID of each field boundary.
_YIELD_COLUMN_INDEX = HARVESTS.names.index("unit_type") + 1
TARGET_HARVESTS = replace(
    HARVESTS,
    columns=(
        *HARVESTS.columns[:_YIELD_COLUMN_INDEX],
        ColumnSpec("yield_bushels", QUANTITY),
        *HARVESTS.columns[_YIELD_COLUMN_INDEX:],
    ),
)
TARGET_FIELDS = replace(
    FARM_FIELDS,
    columns=(
        *FARM_FIELDS.columns,
        ColumnSpec("srid", "int"),
        ColumnSpec("point_count", "int"),
    ),
)
MIGRATED_HARVESTS = replace(TARGET_HARVESTS, name="migrated_harvests")

# Source and target tables of the migration, in foreign key dependency order (parents first).
SOURCE_TABLES = (
    CROP_TYPES,
    MEMBER_ACCOUNTS,
    FARM_FIELDS,
    HARVESTS,
    COMMODITY_PRICES,
    FERTILIZER_STOCK,
)
TARGET_TABLES = {
    spec.name: spec
    for spec in (
        CROP_TYPES,
        MEMBER_ACCOUNTS,
        TARGET_FIELDS,
        TARGET_HARVESTS,
        COMMODITY_PRICES,
        FERTILIZER_STOCK,
    )
}
