"""DuckDB SQL reference implementations of the scalar functions.

Each package has a ``duckdb_sql`` module that defines its jobs' expected output in simple SQL, without regard for
scalability. The tests compare the jobs against these queries, so the two deliberately share no code.
"""

VALUE_COLUMN_NAMES = "field_id crop_type_id harvest_date quantity unit_type moisture_content grade_code created_date".split()
VALUE_LIST = ", ".join(VALUE_COLUMN_NAMES)
VALUE_TYPES = (
    "BIGINT BIGINT DATE DECIMAL(12,2) VARCHAR DECIMAL(5,2) VARCHAR TIMESTAMP".split()
)
JSON_KEYS = "FieldId CropTypeId HarvestDate Quantity UnitType MoistureContent GradeCode CreatedDate".split()

# Declared maximum lengths of the account string columns.
ACCOUNT_LENGTHS = {
    "member_number": 20,
    "first_name": 50,
    "last_name": 50,
    "email": 100,
    "phone_number": 20,
    "address": 200,
    "city": 50,
    "state": 2,
    "zip_code": 10,
    "status": 20,
}
ACCOUNT_COLUMN_NAMES = [*list(ACCOUNT_LENGTHS)[:-1], "membership_date", "status"]

GRADE = r"""CASE WHEN regexp_full_match(trim(grade_code, ' '), '[+-]?(\d+\.?\d*|\.\d+)')
    THEN TRY_CAST(round(TRY_CAST(trim(grade_code, ' ') AS DECIMAL(38,20)), 2) AS DECIMAL(5,2)) END"""


def factor(unit: str = "unit_type") -> str:
    return f"""CASE {unit} WHEN 'tonnes' THEN 36.7437 WHEN 'hundredweight' THEN 1.667
        WHEN 'kilograms' THEN 0.0367437 ELSE 1.0 END"""


def bushels(quantity: str = "quantity", unit: str = "unit_type") -> str:
    return f"CAST(round(CAST({quantity} AS DECIMAL(24,2)) * {factor(unit)}, 2) AS DECIMAL(14,2))"


BUSHELS = bushels()
STORED_YIELD = f"TRY_CAST({BUSHELS} AS DECIMAL(12,2))"


def whole(value: str, scale: int) -> str:
    """Build SQL that converts a decimal with at most ``scale`` places to the integer ``value * 10**scale``."""
    return f"CAST(CAST({value} AS DECIMAL(38,{scale})) * {10**scale} AS HUGEINT)"


def ratio(dividend: str, divisor: str, precision: int, scale: int) -> str:
    """Build SQL that divides two integers, rounding half-up. DuckDB's native division would use doubles."""
    unscaled = (
        f"(2 * abs({dividend}) * {10**scale} + abs({divisor})) // (2 * abs({divisor}))"
    )
    signed = f"CAST(sign({dividend}) * sign({divisor}) * ({unscaled}) AS DECIMAL(30,0))"
    return f"CAST({signed} * {10**-scale:.{scale}f} AS DECIMAL({precision},{scale}))"


def any_differs(
    left_prefix: str, right_prefix: str, columns: list[str] = VALUE_COLUMN_NAMES
) -> str:
    """Build a null-safe predicate that is true if any column differs between the two prefixes."""
    return (
        "("
        + " OR ".join(
            f"{left_prefix}{name} IS DISTINCT FROM {right_prefix}{name}"
            for name in columns
        )
        + ")"
    )


def image_json(harvest_id: str, prefix: str, with_yield: bool) -> str:
    value_exprs = {
        "FieldId": f"{prefix}field_id",
        "CropTypeId": f"{prefix}crop_type_id",
        "HarvestDate": f"""strftime({prefix}harvest_date, '"%Y-%m-%d"')""",
        "YieldBushels": (
            bushels(f"{prefix}quantity", f"{prefix}unit_type") if with_yield else "NULL"
        ),
        "Quantity": f"{prefix}quantity",
        "UnitType": f"to_json({prefix}unit_type)",
        "MoistureContent": f"{prefix}moisture_content",
        "GradeCode": f"to_json({prefix}grade_code)",
        "CreatedDate": f"""strftime({prefix}created_date, '"%Y-%m-%dT%H:%M:%S.%g"')""",
    }
    pairs = ", ".join(
        f"""',"{key}":' || CAST({expr} AS VARCHAR)"""
        for key, expr in value_exprs.items()
    )
    return f"""concat('[{{"HarvestId":', {harvest_id}, {pairs}, '}}]')"""


def _parse_image_sql(side: str) -> str:
    document = f"CASE WHEN json_valid({side}_value) THEN {side}_value END"
    value_exprs = [
        f"json_extract_string({document}, '$[0].{key}')" for key in JSON_KEYS
    ]
    types_match = " AND ".join(
        f"""({expr} IS NULL OR TRY_CAST({expr} AS {type_name}) IS NOT NULL
            AND (json_type({document}, '$[0].{key}') = 'VARCHAR') = {type_name in ("DATE", "VARCHAR", "TIMESTAMP")})"""
        for key, expr, type_name in zip(JSON_KEYS, value_exprs, VALUE_TYPES)
    )
    typed_columns = ", ".join(
        f"CASE WHEN {side}_state = 'ok' THEN TRY_CAST({expr} AS {type_name}) END AS {side}_{name}"
        for name, expr, type_name in zip(VALUE_COLUMN_NAMES, value_exprs, VALUE_TYPES)
    )
    return f"""CASE WHEN {side}_value IS NULL THEN 'absent'
        WHEN json_array_length({document}) = 1 AND json_type({document}, '$[0]') = 'OBJECT' AND {types_match} THEN 'ok'
        ELSE 'broken' END AS {side}_state, {typed_columns}"""


PARSED_LOG = f"(SELECT *, {_parse_image_sql('old')}, {_parse_image_sql('new')} FROM legacy_audit_log)"

DISTINCT_CHANGES = "(SELECT DISTINCT * FROM harvest_changes)"

LATEST_CHANGES = f"""(
SELECT harvest_id, change_id AS last_change_id, {", ".join(f"new_{name} AS {name}" for name in VALUE_COLUMN_NAMES)}
FROM harvest_changes QUALIFY row_number() OVER (PARTITION BY harvest_id ORDER BY change_id DESC) = 1)"""

MERGED_HARVESTS = f"""(
SELECT * FROM harvests WHERE harvest_id NOT IN (SELECT harvest_id FROM harvest_changes)
UNION ALL BY NAME
SELECT * FROM {LATEST_CHANGES} WHERE field_id IS NOT NULL)"""
