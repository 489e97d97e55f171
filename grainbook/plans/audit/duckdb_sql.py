"""DuckDB reference queries for the expected output of the audit jobs."""

from grainbook.functions.duckdb_sql import (
    DISTINCT_CHANGES,
    JSON_KEYS,
    PARSED_LOG,
    VALUE_COLUMN_NAMES,
    any_differs,
    bushels,
    image_json,
)

ALL_AUDIT_ENTRIES = f"""
SELECT change_id, harvest_id,
    CASE WHEN new_field_id IS NULL THEN 'DELETE' WHEN old_field_id IS NULL THEN 'INSERT' ELSE 'UPDATE' END
        AS change_type,
    changed_by, changed_at AS change_date,
    CASE WHEN old_field_id IS NOT NULL THEN {image_json("harvest_id", "old_", with_yield=True)} END AS old_value,
    CASE WHEN new_field_id IS NOT NULL THEN {image_json("harvest_id", "new_", with_yield=True)} END AS new_value
FROM {DISTINCT_CHANGES}"""

HARVEST_AUDIT_SQL = f"""{ALL_AUDIT_ENTRIES}
WHERE statement_id IN (SELECT statement_id FROM harvest_changes WHERE new_field_id IS NOT NULL)"""

HARVEST_SNAPSHOT_AUDIT_SQL = f"""
SELECT coalesce(o.harvest_id, n.harvest_id) AS harvest_id,
    CASE WHEN o.harvest_id IS NULL THEN 'INSERT' WHEN n.harvest_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END
        AS change_type,
    CASE WHEN o.harvest_id IS NOT NULL THEN {image_json("o.harvest_id", "o.", with_yield=False)} END AS old_value,
    CASE WHEN n.harvest_id IS NOT NULL THEN {image_json("n.harvest_id", "n.", with_yield=False)} END AS new_value
FROM harvests o
FULL JOIN (SELECT DISTINCT * EXCLUDE (yield_bushels) FROM migrated_harvests) n ON o.harvest_id = n.harvest_id
WHERE {any_differs("o.", "n.", ["harvest_id", *VALUE_COLUMN_NAMES])}"""

MIGRATE_AUDIT_LOG_SQL = f"""
SELECT audit_id, harvest_id, change_type, changed_by, change_date, old_state, new_state,
    {", ".join(f"{side}_{name}" for side in ("old", "new") for name in VALUE_COLUMN_NAMES)}
FROM {PARSED_LOG}"""


def _text(column: str) -> str:
    return (
        f"strftime({column}, '%Y-%m-%d %H:%M:%S.%g')"
        if "created" in column
        else f"CAST({column} AS VARCHAR)"
    )


AUDIT_COLUMN_CHANGES_SQL = f"WITH entries AS MATERIALIZED {PARSED_LOG}" + " UNION ALL ".join(
    f"""
SELECT audit_id, '{key}' AS attribute, harvest_id, changed_by, change_date,
    {_text(f"old_{name}")} AS old_text, {_text(f"new_{name}")} AS new_text
FROM entries WHERE old_state = 'ok' AND new_state = 'ok' AND old_{name} IS DISTINCT FROM new_{name}"""
    for key, name in zip(JSON_KEYS, VALUE_COLUMN_NAMES)
)

AUDIT_COMPLIANCE_REPORT_SQL = f"""
SELECT CAST(date_trunc('month', change_date) AS DATE) AS month_start, changed_by, count(*) AS entry_count,
    count(*) FILTER (change_type = 'INSERT') AS inserts, count(*) FILTER (change_type = 'UPDATE') AS updates,
    count(*) FILTER (change_type = 'DELETE') AS deletes, count(DISTINCT harvest_id) AS harvest_count,
    count(*) FILTER ('broken' IN (old_state, new_state)) AS unreadable,
    CAST(coalesce(sum(coalesce({bushels("new_quantity", "new_unit_type")}, 0)
        - coalesce({bushels("old_quantity", "old_unit_type")}, 0))
        FILTER ('broken' NOT IN (old_state, new_state)), 0) AS DECIMAL(22,2)) AS net_bushels
FROM {PARSED_LOG} GROUP BY ALL"""
