"""DuckDB SQL equivalents of the validation jobs."""

from grainbook.functions.duckdb_sql import (
    ACCOUNT_LENGTHS,
    BUSHELS,
    DISTINCT_CHANGES,
    PARSED_LOG,
    VALUE_COLUMN_NAMES,
    any_differs,
    factor,
)
from grainbook.plans.production.duckdb_sql import productivity_view_sql

SOURCE_KEYS = {
    "crop_types": "crop_type_id",
    "member_accounts": "member_id",
    "farm_fields": "field_id",
    "harvests": "harvest_id",
    "commodity_prices": "price_id",
    "fertilizer_stock": "stock_id",
}

VALIDATE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS key_count FROM {table}"
    for table, key in {**SOURCE_KEYS, "migrated_harvests": "harvest_id"}.items()
)

VALIDATE_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}.{column}' AS check_name, count(value) FILTER (is_orphan) AS issue_count,
    count(DISTINCT value) FILTER (is_orphan) AS missing_parents, count(*) - count(value) AS null_count
FROM (
    SELECT {column} AS value, {column} NOT IN (SELECT {SOURCE_KEYS[parent]} FROM {parent}) AS is_orphan
    FROM {table})"""
    for table, column, parent in (
        ("farm_fields", "member_id", "member_accounts"),
        ("farm_fields", "current_crop_id", "crop_types"),
        ("harvests", "field_id", "farm_fields"),
        ("harvests", "crop_type_id", "crop_types"),
        ("migrated_harvests", "field_id", "farm_fields"),
        ("migrated_harvests", "crop_type_id", "crop_types"),
        ("commodity_prices", "crop_type_id", "crop_types"),
    )
)

_MAX_LENGTHS = {
    "migrated_harvests": {"unit_type": 20, "grade_code": 10},
    "member_accounts": ACCOUNT_LENGTHS,
    "farm_fields": {"field_name": 100, "soil_type": 50, "irrigation_type": 50},
}
_CONSTRAINTS = [
    *(
        ("migrated_harvests", name, "not_null", f"{name} IS NULL")
        for name in VALUE_COLUMN_NAMES[:5]
    ),
    *(
        (table, name, "max_length", f"length({name}) > {limit}")
        for table, lengths in _MAX_LENGTHS.items()
        for name, limit in lengths.items()
    ),
    (
        "migrated_harvests",
        "harvest_id",
        "unique",
        "count(*) OVER (PARTITION BY harvest_id) > 1",
    ),
    (
        "member_accounts",
        "member_id",
        "unique",
        "count(*) OVER (PARTITION BY member_id) > 1",
    ),
    (
        "member_accounts",
        "member_number",
        "unique",
        "count(*) OVER (PARTITION BY member_number) > 1",
    ),
    ("farm_fields", "field_id", "unique", "count(*) OVER (PARTITION BY field_id) > 1"),
]

VALIDATE_CONSTRAINTS_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, '{rule}' AS rule,
    count(*) FILTER (is_broken) AS violation_count, count(*) AS checked_rows
FROM (SELECT {condition} AS is_broken FROM {table})"""
    for table, name, rule, condition in _CONSTRAINTS
)

INDEX_EFFECTIVENESS_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{columns}' AS index_columns, count(*) AS row_count,
    count(*) FILTER (place = 1) AS key_count, max(found) AS largest_key_rows, avg(found) AS rows_per_search
FROM (
    SELECT count(*) OVER same AS found, row_number() OVER same AS place
    FROM {table} WINDOW same AS (PARTITION BY {columns}))"""
    for table, indexes in {
        "crop_types": ["name", "growing_season"],
        "member_accounts": ["member_number", "last_name,first_name"],
        "farm_fields": ["member_id", "current_crop_id"],
        "harvests": ["field_id", "harvest_date"],
        "commodity_prices": ["crop_type_id,market_date"],
        "fertilizer_stock": ["product_name"],
    }.items()
    for columns in indexes
)

VALIDATE_COMPUTED_YIELD_SQL = f"""
SELECT harvest_id, quantity, unit_type, yield_bushels,
    CAST(CAST(quantity AS DECIMAL(24,2)) * {factor()} AS DECIMAL(22,9)) AS calculated_yield,
    if(yield_bushels = calculated_yield, 'PASS', 'FAIL') AS validation_status,
    if(yield_bushels = {BUSHELS}, 'PASS', 'FAIL') AS rounded_status
FROM migrated_harvests"""

VALIDATE_VIEW_SAMPLE_SQL = (
    f"{productivity_view_sql('migrated_harvests')} ORDER BY f.field_id LIMIT 10"
)

VALIDATE_SAMPLED_ROWS_SQL = f"""
WITH strata AS (
    SELECT crop_type_id, CAST(year(harvest_date) AS INT) AS harvest_year, count(*) AS stratum_rows,
        list_sort(list(harvest_id)) AS ids
    FROM harvests GROUP BY ALL),
drawn AS (
    SELECT DISTINCT unnest([ids[k * stratum_rows // 100 + 1] FOR k IN range(100)]) AS harvest_id,
        crop_type_id, harvest_year, stratum_rows
    FROM strata)
SELECT drawn.*,
    CASE WHEN count(t.harvest_id) = 0 THEN 'missing' WHEN count(t.harvest_id) > 1 THEN 'repeated'
        WHEN bool_or({any_differs("s.", "t.")}) THEN 'changed' ELSE 'equal' END AS status
FROM drawn JOIN harvests s USING (harvest_id) LEFT JOIN migrated_harvests t ON t.harvest_id = s.harvest_id
GROUP BY ALL"""

VALIDATE_AUDIT_COVERAGE_SQL = f"""
WITH last_entries AS (SELECT * FROM {PARSED_LOG} QUALIFY audit_id = max(audit_id) OVER (PARTITION BY harvest_id))
SELECT harvest_id,
    CASE WHEN audit_id IS NULL THEN CASE WHEN created_date >= TIMESTAMP '2024-01-01' THEN 'unlogged' END
        WHEN new_state = 'absent' THEN 'logged_as_deleted' WHEN new_state = 'broken' THEN 'unreadable'
        WHEN {any_differs("", "new_")} THEN 'stale' END AS finding,
    audit_id AS last_audit_id
FROM harvests LEFT JOIN last_entries USING (harvest_id) WHERE finding IS NOT NULL
UNION ALL
SELECT harvest_id, 'unlogged_delete', audit_id FROM last_entries
WHERE new_value IS NOT NULL AND harvest_id NOT IN (SELECT harvest_id FROM harvests)"""

_PREVIOUS_STATE = ", ".join(
    f"if(lag(change_id) OVER chain IS NULL, {name}, lag(new_{name}) OVER chain) AS was_{name}"
    for name in VALUE_COLUMN_NAMES
)

VALIDATE_CHANGE_CHAIN_SQL = f"""
SELECT change_id, harvest_id, previous_change_id,
    CASE WHEN old_field_id IS NULL AND was_field_id IS NOT NULL THEN 'insert_over_live_row'
        WHEN old_field_id IS NOT NULL AND was_field_id IS NULL THEN 'change_of_missing_row'
        WHEN old_field_id IS NOT NULL AND {any_differs("old_", "was_")} THEN 'image_mismatch' END AS break_type,
    CASE WHEN break_type = 'image_mismatch'
        THEN {" + ".join(f"CAST(old_{name} IS DISTINCT FROM was_{name} AS INT)" for name in VALUE_COLUMN_NAMES)}
        END AS differing_columns
FROM (
    SELECT *, lag(change_id) OVER chain AS previous_change_id, {_PREVIOUS_STATE}
    FROM {DISTINCT_CHANGES} LEFT JOIN harvests USING (harvest_id)
    WINDOW chain AS (PARTITION BY harvest_id ORDER BY change_id))
WHERE break_type IS NOT NULL"""

VALIDATE_MIGRATION_SQL = f"""
WITH checks (check_name, issue_count) AS (
    SELECT 'row_count', abs((SELECT count(*) FROM harvests) - (SELECT count(*) FROM migrated_harvests))
    UNION ALL SELECT 'missing_ids', count(*) FROM harvests ANTI JOIN migrated_harvests USING (harvest_id)
    UNION ALL SELECT 'extra_ids', count(DISTINCT harvest_id)
        FROM migrated_harvests ANTI JOIN harvests USING (harvest_id)
    UNION ALL SELECT 'repeated_ids', count(*)
        FROM (SELECT harvest_id FROM migrated_harvests GROUP BY harvest_id HAVING count(*) > 1)
    UNION ALL SELECT 'changed_ids', count(DISTINCT harvest_id)
        FROM harvests s JOIN migrated_harvests t USING (harvest_id) WHERE {any_differs("s.", "t.")}
    UNION ALL SELECT 'computed_yield', count(*) FROM migrated_harvests WHERE (yield_bushels = {BUSHELS}) IS NOT TRUE
    UNION ALL SELECT 'orphaned_fields', count(*) FROM farm_fields ANTI JOIN member_accounts USING (member_id)
    UNION ALL SELECT 'orphaned_harvests', count(*) FROM migrated_harvests ANTI JOIN farm_fields USING (field_id))
SELECT *, if(issue_count = 0, 'PASS', 'FAIL') AS status, max(issue_count) OVER () = 0 AS accepted FROM checks"""
