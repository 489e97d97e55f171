"""Edge-case test database that enforces only NOT NULL and unique key constraints.

Values are sampled from short lists to produce many ties and duplicates, and most tables are skewed so that a third of
the rows share one key. All data is synthetic: the names, emails and phone numbers, and the deliberately malformed
JSON, CSV lines and polygons.
"""

import json
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from grainbook.sources.schemas import VALUE_COLUMNS
from tests.support.sources import (
    make_account,
    box,
    make_change,
    crop,
    make_field,
    make_log_entry,
    quote,
    make_rule,
    update,
    wkb,
)

_UNITS = ["bushels", "bushels", "tonnes", "tonnes", "hundredweight", "kilograms"]
_EDGE_CASE_UNITS = [
    "Tonnes",
    "tonnes ",
    " tonnes",
    "tonnes\t",
    "Kilograms",
    "",
    "x" * 21,
    "🌾" * 20,
    'a"\\/\n\x01é',
]
_GRADES = ["70", "69.995", "79.994", "80", "89.995", "90", "95.5", "55", "100"]
_EDGE_CASE_GRADES = [
    None,
    "",
    " 91 ",
    "91\n",
    "\t91",
    "9e1",
    "88,5",
    "+77",
    "-5",
    ".5",
    "80.",
    "999.995",
]
_EDGE_CASE_GRADES += ["NaN", "٩٠", "x" * 11]
_QUANTITIES = [
    "10.00",
    "10.00",
    "0",
    "-10.00",
    "0.01",
    "15.00",
    "-15.00",
    "50.00",
    "1234.56",
    "9999999999.99",
]
_SOILS = [None, "Loam", "Loam", "loam", "Loam ", "", "Clay", "Peat", "x" * 51]
_STATUSES = [None, "Active", "active ", " ACTIVE", "Inactive", "", "deleted", "x" * 21]
# In the test session's time zone, the second value falls in a DST gap and the third in a DST overlap.
_TIMES = [
    None,
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00.999999",
    "2024-01-01",
    "2023-12-31 23:59:59.5",
]
_TIMES += ["1965-05-05"]
_CROP_IDS = [1, 2, 3, 4, 5, -6]
_MEMBER_IDS = [-2, 0, *range(1, 36), 2**40]
_FIELD_IDS = [-1, *range(1, 100), 2**53 + 1, 2**53 + 2]
_HARVEST_IDS = [-1001, -1000, -1, *range(1, 1400, 2), 2**22, 2**44 + 5]


class _RowFactory:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def skewed(self, values: Sequence, unknown=777):
        """Sample a value, returning the hot key a third of the time and occasionally `unknown`."""
        return (
            values[2]
            if self.chance(1 / 3)
            else unknown if self.chance(0.08) else self.pick(values)
        )

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 6)
            + [rows[7]] * (len(rows) // 3)
        )
        return self.random.sample(rows, len(rows))

    def day(self) -> date:
        return date(
            self.pick([2019, 2021, 2022, 2023, 2024, 2024]),
            self.pick([1, 3, 6, 9, 12]),
            self.pick([1, 30]),
        )

    def load(self) -> dict:
        return {
            "field_id": self.skewed(_FIELD_IDS[:-10]),
            "crop_type_id": self.skewed(_CROP_IDS),
            "harvest_date": self.day(),
            "quantity": self.pick(
                _QUANTITIES if self.chance(0.1) else _QUANTITIES[:-1]
            ),
            "unit_type": self.pick(_EDGE_CASE_UNITS if self.chance(0.15) else _UNITS),
            "moisture_content": self.pick(
                [None, "0", "14.50", "14.50", "-1.00", "999.99"]
            ),
            "grade_code": self.pick(_EDGE_CASE_GRADES if self.chance(0.2) else _GRADES),
            "created_date": self.pick(_TIMES),
        }

    def altered(self, harvest: dict) -> dict:
        column = self.pick(VALUE_COLUMNS)
        return {**harvest, column: None if self.chance(0.3) else self.load()[column]}

    def person(self) -> dict:
        number = self.random.randrange(25)
        return {
            "member_number": self.pick(
                [f"M{self.random.randrange(120)}"] * 6 + ["M1", "m1", "M1 ", "9" * 21]
            ),
            "first_name": self.pick(["Test", " Zoë ", "", "🌾" * 50]),
            "email": self.pick(
                [
                    None,
                    "",
                    " ",
                    f"f{number}@farm.example",
                    f" F{number}@FARM.example ",
                    f"000{number}",
                ]
            ),
            "phone_number": self.pick(
                [None, "none", "000-0", f"000-{number + 1}", f"(000) {number + 2}"]
            ),
            "state": self.pick([None, "IA", "IA", "ia", "", "NE", "NE", "IA "]),
            "status": self.pick(_STATUSES),
            "modified_date": self.pick([*_TIMES, "1900-01-01", "1899-01-01"]),
        }

    def boundary(self) -> bytes | None:
        scale = self.pick([1 / 64, 1 / 64, 1 / 4, 1 / 4, 2])
        x, y = (self.random.randrange(-8, 8) * scale for _ in range(2))
        vertices = [
            (x + self.random.randrange(4) * scale, y + self.random.randrange(4) * scale)
            for _ in range(4)
        ]
        ring = self.pick([[*vertices, vertices[0]], box(x, y, x + scale, y + scale)])
        if self.chance(0.25):
            return wkb(box(50, 50, 51, 51), order=self.pick("<>"))
        if self.chance(0.8):
            holes = [box(x, y, x + scale / 4, y + scale / 4)] * self.pick([0, 0, 1, 2])
            return wkb(ring, *holes, order=self.pick("<>"))
        invalid_wkbs = [
            b"",
            wkb(),
            wkb(ring)[:-1],
            wkb(ring) + b"\0",
            wkb(ring, kind=6),
            wkb(box(0, 0, 181, 1)),
        ]
        return self.pick([None, *invalid_wkbs])

    def logged(self, harvest: dict | None) -> str | None:
        if harvest is None:
            return None
        created_date = harvest["created_date"]
        values = {
            **harvest,
            "created_date": created_date
            and datetime.fromisoformat(created_date).isoformat(),
        }
        numeric_columns = {"field_id", "crop_type_id", "quantity", "moisture_content"}
        pairs = [
            f'"{name.title().replace("_", "")}":{value if name in numeric_columns else json.dumps(str(value))}'
            for name, value in values.items()
            if value is not None
        ]
        text = '[{"HarvestId":0,' + ",".join(pairs) + "}]"
        malformed = [
            text[:-1],
            text[:40],
            text[1:-1],
            text + "x",
            "",
            "[]",
            "[{},{}]",
            '[{"Quantity":"1"}]',
            "[{}]",
        ]
        return self.pick(malformed) if self.chance(0.15) else text

    def line(self) -> str:
        defaults = [
            str(self.skewed(range(150))),
            "1",
            "+2",
            "2024-02-29",
            "1.005",
            "tonnes",
            "",
            "",
            "",
        ]
        edge_cases = [
            '""',
            '"1"',
            '"a,""b"""',
            '"open',
            '"a"b',
            'a"b',
            "1,2",
            " 1",
            "1e2",
            ".5",
            "5.",
            "999.995",
        ]
        edge_cases += ["", "x" * 21, str(2**63), str(-(2**63))]
        edge_cases += [
            "2023-02-29",
            "2024-2-1",
            "2024-03-10 02:30:00.000",
            "2024-01-01 24:00:00.000",
        ]
        return ",".join(
            self.pick(edge_cases) if self.chance(0.1) else value for value in defaults
        )

    def changes(self, harvests: dict[int, dict]) -> list[dict]:
        state = dict(harvests)
        rows = []
        now = datetime(2025, 3, 8, 20)
        for change_id in range(-3, 900, 3):
            harvest_id = self.skewed(
                _HARVEST_IDS[:150], unknown=self.random.randrange(5000, 5008)
            )
            old = (
                self.pick([None, self.load()])
                if self.chance(0.1)
                else state.get(harvest_id)
            )
            new = state[harvest_id] = (
                None if self.chance(0.25) else self.altered(old or self.load())
            )
            now += timedelta(
                minutes=self.pick([0, 0, 1, 10, 30, 30, 45]),
                microseconds=self.pick([0, 0, 0, 1]),
            )
            lag = timedelta(
                microseconds=self.pick(
                    [-1, 0, 1500, 3_600_000_999, 3_600_001_000, 10**11]
                )
            )
            metadata = {
                "statement_id": self.skewed(range(200)),
                "changed_by": self.skewed(["a", "A", "svc", "a "], ""),
            }
            rows.append(
                make_change(
                    change_id,
                    harvest_id,
                    old,
                    new,
                    changed_at=now,
                    captured_at=now + lag,
                    **metadata,
                )
            )
        return self.redelivered(rows)

    def updates(self) -> list[dict]:
        rows = [
            update(
                update_id,
                (
                    None
                    if self.chance(0.3)
                    else self.skewed(_MEMBER_IDS, unknown=self.pick([500, 501, 2**41]))
                ),
                is_deleted=self.chance(0.2),
                last_name=None if self.chance(0.1) else "Farmer",
                **self.person(),
            )
            for update_id in range(-2, 500, 2)
        ]
        return self.redelivered(rows)

    def migrated(self, harvests: dict[int, dict]) -> list[dict]:
        ids = [
            harvest_id
            for harvest_id in [*harvests, 9000, 9001]
            for _ in range(self.pick([0, 1, 1, 1, 1, 1, 2]))
        ]
        rows = []
        for harvest_id in ids + [5] * 250:
            harvest = harvests.get(harvest_id) or self.load()
            harvest = self.altered(harvest) if self.chance(0.2) else harvest
            stored_yield = self.pick([harvest["quantity"]] * 4 + ["367.44", None])
            rows.append(
                {"harvest_id": harvest_id, **harvest, "yield_bushels": stored_yield}
            )
        return rows

    def log(self, harvests: dict[int, dict]) -> list[dict]:
        rows = []
        for audit_id in range(-2, 400):
            harvest_id = self.skewed(
                _HARVEST_IDS[:200], unknown=self.random.randrange(6000, 6010)
            )
            harvest = harvests.get(harvest_id) or self.load()
            old, new = (
                self.logged(self.pick([None, harvest, harvest, self.altered(harvest)]))
                for _ in range(2)
            )
            timestamp = self.pick(
                [
                    "2024-10-01",
                    "2024-10-01 00:00:00.000001",
                    "2024-12-31 23:30",
                    "2024-03-10 02:30",
                ]
            )
            operation = self.pick(["INSERT", "UPDATE", "DELETE", "update"])
            user = self.pick("aAb")
            rows.append(
                make_log_entry(
                    audit_id,
                    harvest_id,
                    old,
                    new,
                    change_date=timestamp,
                    change_type=operation,
                    changed_by=user,
                )
            )
        return rows

    def lot(self, stock_id: int) -> dict:
        return {
            "stock_id": stock_id,
            "product_name": self.pick(["Urea", " UREA ", "Ürea", "Lime", "x" * 101]),
            "quantity_on_hand": self.pick(_QUANTITIES),
            "unit": self.pick(["kg", "KG"]),
            "cost_per_unit": self.pick(
                ["0.0050", "1.2345", "0", "999999999999999.9999"]
            ),
            "reorder_level": self.pick([None, "10.00", "0.02", "9999999999.99"]),
            "expiration_date": self.pick(
                [None, "2024-12-31", "2025-01-01", "2025-03-31", "2025-04-01"]
            ),
        }


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    factory = _RowFactory(seed)
    duplicate_values = factory.load()
    harvests = {
        harvest_id: duplicate_values if factory.chance(0.2) else factory.load()
        for harvest_id in _HARVEST_IDS
    }
    seasons = [
        "Spring",
        "spring / FALL ",
        "Winter/",
        "Autumn",
        "Summer/Fall",
        "Spring" * 9,
    ]
    weights = ["60", "56", None, "0", "0.01", "-48"]
    prices = ["0", "5.0000", "5.0000", "7.3333", "-1.0000", "12.3457"]
    return {
        "crop_types": [
            crop(
                crop_id,
                growing_season=season,
                pounds_per_bushel=weight,
                days_to_maturity=factory.pick([0, 1, 92, 400]),
            )
            for crop_id, season, weight in zip(_CROP_IDS, seasons, weights)
        ],
        "member_accounts": [
            make_account(
                member_id, created_date=factory.pick(_TIMES), **factory.person()
            )
            for member_id in _MEMBER_IDS
        ],
        "farm_fields": [
            make_field(
                field_id,
                factory.skewed(_MEMBER_IDS),
                acreage=factory.pick(
                    ["0", "-5", "0.01", "3", "7", "10", "10", "640", "99999999.99"]
                ),
                soil_type=factory.pick(_SOILS),
                current_crop_id=(
                    None if factory.chance(0.1) else factory.skewed(_CROP_IDS)
                ),
                gps_boundary=factory.boundary(),
            )
            for field_id in _FIELD_IDS
        ],
        "harvests": [
            {"harvest_id": harvest_id, **harvest}
            for harvest_id, harvest in harvests.items()
        ],
        "commodity_prices": [
            quote(
                price_id,
                crop_id := factory.skewed([1, 2, 3, 4, -6]),
                factory.day(),
                Decimal("5.1") if crop_id == 4 else factory.pick(prices),
                market_name=factory.pick([None, "", "North", "north", "x" * 101]),
            )
            for price_id in range(1, 700, 2)
        ],
        "fertilizer_stock": [factory.lot(stock_id) for stock_id in range(10, 90)],
        "rotation_rules": [
            make_rule(
                n,
                factory.skewed(_CROP_IDS),
                factory.skewed(_CROP_IDS),
                factory.pick([-1, 5, 7, 10]),
                factory.pick(_SOILS[:4]),
            )
            for n in range(-1, 50)
        ],
        "harvest_changes": factory.changes(harvests),
        "member_updates": factory.updates(),
        "legacy_audit_log": factory.log(harvests),
        "harvest_export_lines": [
            {
                "line_id": n,
                "file_name": f"{n // 100}.csv",
                "line_no": n % 100,
                "line_text": factory.line(),
            }
            for n in range(600)
        ],
        "migrated_harvests": factory.migrated(harvests),
    }
