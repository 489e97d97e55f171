"""Build source directories from test rows. Each row only needs to specify the columns relevant to its test."""

import struct
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from grainbook.sources import schemas

SPECS = {
    spec.name: spec
    for spec in (
        *schemas.SOURCE_TABLES,
        schemas.ROTATION_RULES,
        schemas.HARVEST_CHANGES,
        schemas.MEMBER_UPDATES,
        schemas.LEGACY_AUDIT_LOG,
        schemas.HARVEST_EXPORT_LINES,
        schemas.MIGRATED_HARVESTS,
    )
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


def _to_arrow_array(values: list, type_name: str) -> pa.Array:
    if type_name.startswith("decimal"):
        precision, scale = map(int, type_name[8:-1].split(","))
        decimals = [None if value is None else Decimal(str(value)) for value in values]
        return pa.array(decimals, pa.decimal128(precision, scale))
    if type_name in _PARSERS:
        values = [
            _PARSERS[type_name](value) if isinstance(value, str) else value
            for value in values
        ]
    return pa.array(values, _ARROW_TYPES[type_name])


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    spec = SPECS[table_name]
    assert all(row.keys() <= set(spec.names) for row in rows)
    arrays = [
        _to_arrow_array([row.get(column.name) for row in rows], column.type)
        for column in spec.columns
    ]
    return pa.table(arrays, spec.names)


def read_rows(source: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{source}/{table_name}.parquet").to_pylist()


class Source:
    """A source directory with one Parquet subdirectory per table. All tables start empty."""

    def __init__(self, root_dir: Path):
        self.path = str(root_dir)
        for name in SPECS:
            (root_dir / f"{name}.parquet").mkdir(parents=True)
        self.add(**{name: [] for name in SPECS})

    def add(self, **tables: list[dict]) -> "Source":
        """Append rows to the given tables, writing one new Parquet file per table."""
        for name, rows in tables.items():
            table_dir = Path(self.path) / f"{name}.parquet"
            pq.write_table(
                to_arrow_table(name, rows),
                table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
            )
        return self


def crop(crop_type_id: int, **columns) -> dict:
    defaults = {
        "name": f"Crop {crop_type_id}",
        "growing_season": "Spring",
        "days_to_maturity": 100,
    }
    return {"crop_type_id": crop_type_id, **defaults, **columns}


def _member_defaults(number: str) -> dict:
    # These personal details are synthetic test data.
    return {
        "member_number": number,
        "first_name": "Test",
        "last_name": "Farmer",
        "membership_date": "2020-01-01",
    }


def make_account(member_id: int, **columns) -> dict:
    return {"member_id": member_id, **_member_defaults(f"M{member_id}"), **columns}


def update(update_id: int, member_id: int | None, **columns) -> dict:
    defaults = {
        "extracted_at": "2025-01-02",
        "is_deleted": False,
        **_member_defaults(f"M{member_id or f'A{update_id}'}"),
    }
    return {"update_id": update_id, "member_id": member_id, **defaults, **columns}


def make_field(field_id: int, member_id: int = 1, **columns) -> dict:
    return {
        "field_id": field_id,
        "member_id": member_id,
        "field_name": f"Field {field_id}",
        "acreage": 10,
        **columns,
    }


def load(**columns) -> dict:
    """Build a harvest's non-key columns from defaults and the given overrides."""
    defaults = {
        "field_id": 1,
        "crop_type_id": 1,
        "harvest_date": "2024-08-01",
        "quantity": 100,
        "unit_type": "bushels",
    }
    return defaults | columns


def make_harvest(harvest_id: int, **columns) -> dict:
    return {"harvest_id": harvest_id, **load(**columns)}


def quote(
    price_id: int, crop_type_id: int, market_date: str | date, price, **columns
) -> dict:
    values = {
        "crop_type_id": crop_type_id,
        "market_date": market_date,
        "price_per_bushel": price,
    }
    return {"price_id": price_id, **values, **columns}


def make_rule(
    rule_id: int,
    last_crop_id: int,
    next_crop_id: int,
    score: int,
    soil_type: str | None = None,
) -> dict:
    crops = {"last_crop_id": last_crop_id, "next_crop_id": next_crop_id}
    return {"rule_id": rule_id, **crops, "score": score, "soil_type": soil_type}


def make_change(
    change_id: int,
    harvest_id: int,
    old: dict | None = None,
    new: dict | None = None,
    **columns,
) -> dict:
    images = {"old": old or {}, "new": new or {}}
    image_columns = {
        f"{prefix}_{name}": value
        for prefix, image in images.items()
        for name, value in image.items()
    }
    defaults = {
        "statement_id": change_id,
        "changed_by": "clerk",
        "changed_at": "2025-01-05",
        "captured_at": "2025-01-05",
    }
    return {
        "change_id": change_id,
        "harvest_id": harvest_id,
        **defaults,
        **image_columns,
        **columns,
    }


def make_log_entry(
    audit_id: int,
    harvest_id: int,
    old: str | None = None,
    new: str | None = None,
    **columns,
) -> dict:
    defaults = {
        "change_type": "UPDATE",
        "changed_by": "clerk",
        "change_date": "2024-11-01",
    }
    return {
        "audit_id": audit_id,
        "harvest_id": harvest_id,
        **defaults,
        "old_value": old,
        "new_value": new,
        **columns,
    }


def wkb(*rings: list[tuple[float, float]], order: str = "<", kind: int = 3) -> bytes:
    body = b"".join(
        struct.pack(f"{order}I{2 * len(ring)}d", len(ring), *sum(ring, ()))
        for ring in rings
    )
    return struct.pack(f"{order}BII", order == "<", kind, len(rings)) + body


def box(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]
