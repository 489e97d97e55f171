"""Brute-force Python reference implementations of the jobs that are hard to express in SQL."""

import itertools
import math
import re
import struct
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from fractions import Fraction
from functools import cache

from tests.support.sources import SPECS, read_rows

Ring = list[tuple[float, float]]


def parse_rings(boundary: bytes | None) -> list[Ring] | None:
    """Parse a WKB polygon into rings, or return None if it is missing or invalid."""
    if not boundary or boundary[0] > 1:
        return None
    order, offset, rings = "><"[boundary[0]], 9, []
    try:
        geom_type, ring_count = struct.unpack_from(f"{order}II", boundary, 1)
        for _ in range(ring_count):
            (size,) = struct.unpack_from(f"{order}I", boundary, offset)
            rings.append(
                [
                    struct.unpack_from(f"{order}dd", boundary, offset + 4 + 16 * index)
                    for index in range(size)
                ]
            )
            offset += 4 + 16 * size
    except struct.error:
        return None
    is_closed = all(len(ring) >= 4 and ring[0] == ring[-1] for ring in rings)
    in_range = all(abs(x) <= 180 and abs(y) <= 90 for ring in rings for x, y in ring)
    return (
        rings
        if geom_type == 3
        and rings
        and offset == len(boundary)
        and is_closed
        and in_range
        else None
    )


def _to_fractions(ring: Ring) -> list[tuple[Fraction, Fraction]]:
    return [(Fraction(x), Fraction(y)) for x, y in ring]


def acres(rings: list[Ring]) -> float:
    edges = [itertools.pairwise(_to_fractions(ring)) for ring in rings]
    areas = [
        abs(sum(ax * by - bx * ay for (ax, ay), (bx, by) in ring)) / 2 for ring in edges
    ]
    latitudes = [y for _, y in rings[0]]
    longitude_scale = math.cos(math.radians((min(latitudes) + max(latitudes)) / 2))
    return (
        float(areas[0] - sum(areas[1:]))
        * 111195
        * 111195
        * longitude_scale
        / 4046.8564224
    )


def _cross_product(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _covers(ring, point) -> bool:
    """Return whether the point lies on or inside the ring."""
    edges = list(itertools.pairwise(ring))
    if any(
        _cross_product(a, b, point) == 0 and min(a, b) <= point <= max(a, b)
        for a, b in edges
    ):
        return True
    x, y = point
    crossings = (
        ax + (y - ay) * (bx - ax) / (by - ay)
        for (ax, ay), (bx, by) in edges
        if (ay > y) != (by > y)
    )
    return sum(crossing > x for crossing in crossings) % 2 == 1


def rings_intersect(ring_a: Ring, ring_b: Ring) -> bool:
    p = _to_fractions(ring_a)
    q = _to_fractions(ring_b)
    edges_cross = any(
        _cross_product(a, b, c) * _cross_product(a, b, d) < 0
        and _cross_product(c, d, a) * _cross_product(c, d, b) < 0
        for a, b in itertools.pairwise(p)
        for c, d in itertools.pairwise(q)
    )
    return (
        edges_cross
        or any(_covers(p, point) for point in q)
        or any(_covers(q, point) for point in p)
    )


def find_overlaps(source: str) -> list[tuple]:
    polygons = []
    for row in sorted(
        read_rows(source, "farm_fields"), key=lambda row: row["field_id"]
    ):
        if rings := parse_rings(row["gps_boundary"]):
            bounds = [(min(axis), max(axis)) for axis in zip(*rings[0])]
            polygons.append((row["field_id"], row["member_id"], rings[0], bounds))
    return [
        (field_a, field_b, member_a, member_b, member_a == member_b)
        for (field_a, member_a, a, bounds_a), (
            field_b,
            member_b,
            b,
            bounds_b,
        ) in itertools.combinations(polygons, 2)
        if all(max(p[0], q[0]) <= min(p[1], q[1]) for p, q in zip(bounds_a, bounds_b))
        and rings_intersect(a, b)
    ]


def is_too_long(table: str, row: dict) -> bool:
    return any(
        len(row[name] or "") > limit for name, limit in SPECS[table].lengths.items()
    )


def bushels(row: dict) -> Decimal:
    factors = {
        "tonnes": Decimal("36.7437"),
        "hundredweight": Decimal("1.667"),
        "kilograms": Decimal("0.0367437"),
    }
    return (row["quantity"] * factors.get(row["unit_type"], 1)).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )


def read_source_tables(source: str) -> dict[str, dict[int, dict]]:
    """Return the rows of the six source tables, indexed by table name and primary key."""
    return {
        table: {row[SPECS[table].key]: row for row in read_rows(source, table)}
        for table in list(SPECS)[:6]
    }


def expected_row_outcomes(
    tables: dict[str, dict[int, dict]],
) -> dict[str, dict[int, str]]:
    outcomes, seen_member_numbers = {}, set()
    for table, rows in tables.items():
        spec, outcomes[table] = SPECS[table], {}
        for _, row in sorted(rows.items()):
            foreign_keys = [
                (parent, row[name])
                for name, parent in spec.parents.items()
                if row[name] is not None
            ]
            parent_outcomes = {
                outcomes[parent].get(key) for parent, key in foreign_keys
            }
            if any(row[name] is None for name in spec.required):
                outcome = "missing"
            elif is_too_long(table, row):
                outcome = "too_long"
            elif table == "member_accounts":
                outcome = (
                    "duplicate"
                    if row["member_number"] in seen_member_numbers
                    else "loaded"
                )
                seen_member_numbers.add(row["member_number"])
            elif row.get("gps_boundary") is not None and not parse_rings(
                row["gps_boundary"]
            ):
                outcome = "bad_boundary"
            elif table == "harvests" and abs(bushels(row)) >= 10**10:
                outcome = "overflow"
            else:
                outcome = (
                    "orphan"
                    if None in parent_outcomes
                    else (
                        "loaded" if parent_outcomes <= {"loaded"} else "parent_rejected"
                    )
                )
            outcomes[table][row[spec.key]] = outcome
    return outcomes


def expected_migration_outcomes(source: str) -> list[tuple]:
    outcomes = expected_row_outcomes(read_source_tables(source))
    return [
        (table, *count)
        for table, by_id in outcomes.items()
        for count in Counter(by_id.values()).items()
    ]


def replay_feeds(source: str) -> dict[str, dict[int, dict]]:
    """Apply the member and harvest change feeds to the source tables, one row at a time."""
    tables = read_source_tables(source)
    accounts = tables["member_accounts"]
    harvests = tables["harvests"]
    initial_accounts = dict(tables["member_accounts"])

    def get_modified_date(row: dict) -> datetime:
        return row.get("modified_date") or datetime.min

    for row in sorted(
        read_rows(source, "member_updates"),
        key=lambda row: (get_modified_date(row), row["update_id"]),
    ):
        account = initial_accounts.get(row["member_id"], {})
        if row["member_id"] is not None and get_modified_date(row) >= get_modified_date(
            account
        ):
            accounts[row["member_id"]] = {
                name: (account | row).get(name)
                for name in SPECS["member_accounts"].names
            }
            if row["is_deleted"]:
                del accounts[row["member_id"]]
    for row in sorted(
        read_rows(source, "harvest_changes"), key=lambda row: row["change_id"]
    ):
        key = row["harvest_id"]
        harvests[key] = {
            name: row.get(f"new_{name}", key) for name in SPECS["harvests"].names
        }
        if row["new_field_id"] is None:
            del harvests[key]
    return tables


def expected_cutover_changes(source: str) -> list[tuple]:
    initial = read_source_tables(source)
    final = replay_feeds(source)
    before = expected_row_outcomes(initial)
    after = expected_row_outcomes(final)
    changes = []
    for table, rows in initial.items():
        for key in rows.keys() | final[table].keys():
            is_modified = (
                key in rows and key in final[table] and rows[key] != final[table][key]
            )
            if is_modified or before[table].get(key) != after[table].get(key):
                changes.append(
                    (
                        table,
                        key,
                        before[table].get(key),
                        after[table].get(key),
                        is_modified,
                    )
                )
    return changes


def expected_reconciliation_report(source: str) -> list[tuple]:
    """Return the report for a correct migration and the trial load, with a match flag in place of the checksums."""
    tables = read_source_tables(source)
    migrated = read_rows(source, "migrated_harvests")
    loaded = {
        name: {key for key in rows if rows[key] == "loaded"}
        for name, rows in expected_row_outcomes(tables).items()
    }
    harvests = tables["harvests"]
    spec = SPECS["harvests"]
    id_counts = Counter(row["harvest_id"] for row in migrated)
    error_counts = [
        len(harvests.keys() - id_counts.keys()),
        len(id_counts.keys() - harvests.keys()),
        sum(count > 1 for count in id_counts.values()),
        len(
            {
                row["harvest_id"]
                for row in migrated
                if not harvests.get(row["harvest_id"], {}).items() <= row.items()
            }
        ),
        sum(
            any(
                row[c] is not None and row[c] not in loaded[p]
                for c, p in spec.parents.items()
            )
            for row in migrated
        ),
        sum(
            row["quantity"] is None or row["yield_bushels"] != bushels(row)
            for row in migrated
        ),
    ]
    check_results = "FAIL" if any(error_counts) else "PASS", not any(error_counts[:4])
    trial_row = (
        "migrated_harvests",
        len(harvests),
        len(migrated),
        0,
        *error_counts,
        *check_results,
    )
    counts = (
        (name, len(rows), len(loaded[name]), len(rows) - len(loaded[name]))
        for name, rows in tables.items()
    )
    return [
        trial_row,
        *((*table_counts, *[0] * 6, "PASS", True) for table_counts in counts),
    ]


def _split_line(line: str) -> list[str] | None:
    cells, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            cells.append("")
            state = "start"
        elif char == '"' and state != "plain":
            cells[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            cells[-1] += char
            state = "plain" if state == "start" else state
    return None if state == "quoted" else cells


def _typed(text: str, type_name: str):
    """Parse text as the given type, raising ValueError or InvalidOperation if it is invalid."""
    if type_name == "bigint":
        value = int(text)
        is_valid = re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
    elif type_name == "date":
        value = datetime.strptime(text, "%Y-%m-%d").date()
        is_valid = value.isoformat() == text
    elif type_name == "timestamp_ntz":
        value = datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f")
        is_valid = value.isoformat(" ", "milliseconds") == text
    elif type_name.startswith("decimal"):
        value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        is_valid = set(text) <= set("+-.0123456789") and abs(value) < 10 ** (
            int(type_name[8:-3]) - 2
        )
    else:
        return text
    if not is_valid:
        raise ValueError(text)
    return value


def _validate_line(line: str) -> tuple[str, dict]:
    cells = _split_line(line)
    if cells is None or len(cells) != 9:
        return "malformed", {}
    if not all(cells[:6]):
        return "missing", {}
    try:
        row = {
            c.name: _typed(cell, c.type) if cell else None
            for c, cell in zip(SPECS["harvests"].columns, cells)
        }
    except (ValueError, InvalidOperation):
        return "bad_value", {}
    return "too_long" if is_too_long("harvests", row) else "loaded", row


def expected_line_outcomes(lines: list[dict]) -> list[tuple]:
    results, loaded_ids = [], set()
    for line in sorted(
        (line for line in lines if line["line_no"] > 1),
        key=lambda line: line["line_id"],
    ):
        outcome, row = _validate_line(line["line_text"])
        if outcome == "loaded":
            outcome = "duplicate" if row["harvest_id"] in loaded_ids else outcome
            loaded_ids.add(row["harvest_id"])
        values = row.values() if outcome == "loaded" else [None] * 9
        results.append((line["line_id"], line["file_name"], outcome, *values))
    return results


def find_best_plans(source: str, seasons: int) -> list[tuple]:
    """Find the highest-scoring rotation plan for each field by exhaustive search over crop sequences."""
    quotes = sorted(
        read_rows(source, "commodity_prices"),
        key=lambda row: (row["market_date"], row["price_per_bushel"]),
    )
    prices = {row["crop_type_id"]: row["price_per_bushel"] for row in quotes}
    crops = sorted(
        row["crop_type_id"]
        for row in read_rows(source, "crop_types")
        if row["crop_type_id"] in prices
    )
    sorted_rules = sorted(
        read_rows(source, "rotation_rules"), key=lambda row: row["rule_id"]
    )
    rules = {
        (row["last_crop_id"], row["next_crop_id"], row["soil_type"]): row["score"]
        for row in sorted_rules
    }

    @cache
    def score_transition(last_id: int, next_id: int, soil: str | None) -> Decimal:
        score = rules.get(
            (last_id, next_id, soil),
            rules.get((last_id, next_id, None), {1: 10, 2: 5}.get(last_id, 7)),
        )
        return score * Decimal("0.6") + prices[next_id] * Decimal("0.04")

    @cache
    def find_best_plan(current_id: int, soil: str | None) -> list[tuple]:
        plans = (
            list(itertools.pairwise((current_id, *plan)))
            for plan in itertools.product(crops, repeat=seasons)
        )
        scored = (
            [(b, score_transition(a, b, soil)) for a, b in plan]
            for plan in plans
            if all(a != b for a, b in plan)
        )
        return max(
            scored, key=lambda steps: sum(score for _, score in steps), default=[]
        )

    return [
        (row["field_id"], season, crop_id, score, sum(score for _, score in plan))
        for row in read_rows(source, "farm_fields")
        if row["current_crop_id"] is not None
        and (plan := find_best_plan(row["current_crop_id"], row["soil_type"]))
        for season, (crop_id, score) in enumerate(plan, 1)
    ]
