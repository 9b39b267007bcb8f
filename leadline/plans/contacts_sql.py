"""DuckDB SQL for the contact changelog queries."""

from leadline.plans.inputs_sql import CONTACTS_CTE, QUOTES_CTE

CHANGES_CTE = """
compared AS (
    SELECT *, NOT lag(deleted, 1, true) OVER in_order AS was_live,
        lag(contact_id) OVER in_order AS old_id, lag(name) OVER in_order AS old_name,
        lag(telephone_number) OVER in_order AS old_telephone_number
    FROM writes WINDOW in_order AS (PARTITION BY record_key ORDER BY ts_ms, seq)),
changes AS (
    SELECT * FROM compared
    WHERE was_live = deleted OR contact_id IS DISTINCT FROM old_id
        OR name IS DISTINCT FROM old_name
        OR telephone_number IS DISTINCT FROM old_telephone_number)"""

GROUPS_CTE = """
numbers AS (
    SELECT DISTINCT record_key, regexp_replace(telephone_number, '[^0-9]', '', 'g') AS digits
    FROM writes WHERE length(digits) >= 7 AND digits != repeat(digits[1], length(digits))),
spokes AS (SELECT record_key AS a, min(record_key) OVER (PARTITION BY digits) AS b FROM numbers),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached AS (
    SELECT DISTINCT record_key, record_key AS origin FROM writes WHERE NOT deleted
    UNION
    SELECT b, origin FROM reached JOIN links ON a = record_key WHERE origin < b),
grouped AS (SELECT record_key, min(origin) AS group_id FROM reached GROUP BY record_key)"""

LATEST_BY_KEY = f"""
WITH {CONTACTS_CTE} SELECT record_key, seq, contact_id, name, telephone_number FROM live"""

CONTACT_HISTORY = f"""
WITH {CONTACTS_CTE}, {CHANGES_CTE}
SELECT seq, record_key, count(*) FILTER (NOT deleted) OVER in_order AS version_no, contact_id, name,
    telephone_number, ts_ms AS valid_from_ms, lead(ts_ms) OVER in_order AS valid_to_ms
FROM changes WINDOW in_order AS (PARTITION BY record_key ORDER BY ts_ms, seq)
QUALIFY NOT deleted"""

CONTACTS_MERGE = f"""
WITH {CONTACTS_CTE},
base AS (
    SELECT * FROM writes WHERE ts < TIMESTAMPTZ '2024-01-15 12:00:00+00'
    QUALIFY NOT deleted
        AND row_number() OVER (PARTITION BY record_key ORDER BY ts_ms DESC, seq DESC) = 1)
SELECT record_key,
    CASE WHEN b.seq IS NULL THEN 'inserted' WHEN a.seq IS NULL THEN 'deleted'
        WHEN a.contact_id IS DISTINCT FROM b.contact_id OR a.name IS DISTINCT FROM b.name
            OR a.telephone_number IS DISTINCT FROM b.telephone_number THEN 'updated'
        ELSE 'unchanged' END AS action,
    a.contact_id, a.name, a.telephone_number
FROM base b FULL JOIN live a USING (record_key)"""

CONTACTS_UPSERT_STREAM = f"""
WITH {CONTACTS_CTE}
SELECT record_key, seq, deleted, contact_id, name, telephone_number FROM last_writes"""

CONTACT_CHANGE_FEED = f"""
WITH {CONTACTS_CTE}, {CHANGES_CTE}
SELECT seq, record_key,
    CASE WHEN deleted THEN 'delete' WHEN was_live THEN 'update' ELSE 'insert' END AS action,
    old_name, old_telephone_number, name AS new_name, telephone_number AS new_telephone_number
FROM changes"""

CONTACT_ID_CONFLICTS = f"""
WITH {CONTACTS_CTE}, {QUOTES_CTE}
SELECT record_key, contact_id,
    CASE WHEN contact_id IS NULL THEN 'missing'
        WHEN contact_id IN (SELECT record_key FROM live) THEN 'other_contact'
        ELSE 'dangling' END AS kind,
    (SELECT count(*) FROM quotes WHERE user_id = live.record_key) AS quotes
FROM live WHERE contact_id IS DISTINCT FROM record_key"""

CONTACT_IDENTITY_GROUPS = f"""
WITH RECURSIVE {CONTACTS_CTE}, {GROUPS_CTE}
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped"""
