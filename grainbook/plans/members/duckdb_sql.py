"""DuckDB SQL equivalents of the member jobs."""

from grainbook.functions.duckdb_sql import ACCOUNT_COLUMN_NAMES
from grainbook.plans.migration.duckdb_sql import OVERLONG_ACCOUNT_COLUMN

_VERSIONS = """(
SELECT *, false AS is_deleted FROM member_accounts
UNION ALL BY NAME SELECT * FROM member_updates WHERE member_id IS NOT NULL)"""

SYNC_MEMBER_ACCOUNTS_SQL = f"""
WITH winners AS (
    SELECT * FROM {_VERSIONS} QUALIFY
    row_number() OVER (PARTITION BY member_id ORDER BY modified_date DESC NULLS LAST, update_id DESC NULLS LAST) = 1)
SELECT w.member_id, {", ".join(f"w.{name}" for name in ACCOUNT_COLUMN_NAMES)}, a.created_date, w.modified_date,
    CASE WHEN update_id IS NULL THEN 'kept' WHEN a.member_id IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM winners w LEFT JOIN member_accounts a ON a.member_id = w.member_id WHERE NOT is_deleted"""

ENROLL_NEW_MEMBERS_SQL = f"""
WITH checked AS (
    SELECT DISTINCT update_id, member_number, coalesce(status, 'Active') AS status,
        CASE WHEN member_number IS NULL OR first_name IS NULL OR last_name IS NULL OR membership_date IS NULL
                THEN 'missing'
            WHEN {OVERLONG_ACCOUNT_COLUMN} IS NOT NULL THEN 'too_long'
            WHEN member_number IN (SELECT member_number FROM member_accounts) THEN 'taken' END AS fault
    FROM member_updates WHERE member_id IS NULL AND NOT is_deleted),
assessed AS (
    SELECT *, coalesce(fault,
        if(row_number() OVER (PARTITION BY member_number, fault ORDER BY update_id) = 1, 'enrolled', 'duplicate'))
        AS outcome
    FROM checked)
SELECT update_id, member_number, outcome,
    CASE WHEN outcome = 'enrolled' THEN (SELECT coalesce(max(member_id), 0) FROM {_VERSIONS})
        + row_number() OVER (PARTITION BY outcome ORDER BY update_id) END AS member_id,
    status
FROM assessed"""

MEMBER_STATUS_HISTORY_SQL = f"""
WITH counted AS (
    SELECT member_id, coalesce(modified_date, TIMESTAMP '1900-01-01') AS valid_from,
        if(is_deleted, 'deleted', coalesce(lower(trim(status, ' ')), 'active')) AS status
    FROM {_VERSIONS}
    QUALIFY row_number() OVER (PARTITION BY member_id, valid_from ORDER BY update_id DESC NULLS LAST) = 1),
starts AS (
    SELECT * FROM counted QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY member_id ORDER BY valid_from))
SELECT member_id, valid_from, lead(valid_from) OVER (PARTITION BY member_id ORDER BY valid_from) AS valid_to, status,
    valid_to IS NULL AS is_current
FROM starts"""

MEMBER_DUPLICATE_GROUPS_SQL = """
WITH RECURSIVE contacts AS (
    SELECT member_id, unnest(['email ' || nullif(lower(trim(email, ' ')), ''),
        'phone ' || nullif(regexp_replace(phone_number, '[^0-9]', '', 'g'), '')]) AS contact
    FROM member_accounts),
links AS (SELECT DISTINCT a.member_id AS a, b.member_id AS b FROM contacts a JOIN contacts b USING (contact)),
reached (member_id, origin) AS (
    SELECT member_id, member_id FROM member_accounts WHERE member_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION SELECT b, origin FROM reached JOIN links ON a = member_id WHERE b > origin)
SELECT member_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY member_id"""
