"""DuckDB SQL for the queries on the legacy lead store and its archive."""

from leadline.plans.inputs_sql import ARCHIVE_CTE, CONTACTS_CTE, STORE_CTE

REQUEST_STORE_RESTORE = f"WITH {STORE_CTE} SELECT * FROM restored"

FRESH_REQUESTS = f"""
WITH {STORE_CTE}
SELECT partition_no, user_id, quotes_number, reference, name, telephone_number
FROM entries WHERE deduplicated_number = 0"""

DUE_REQUESTS = f"""
WITH {STORE_CTE}
SELECT partition_no, user_id, quotes_number, reference, name, telephone_number,
    deduplicated_number, scheduled_at_ms,
    epoch_ms(TIMESTAMP '2024-01-01 00:00:20') - scheduled_at_ms AS overdue_ms, true AS forwarded
FROM entries WHERE NOT entries.forwarded AND overdue_ms > 0"""

DELIVERY_AUDIT = f"""
WITH {STORE_CTE}, {ARCHIVE_CTE},
stored AS (
    SELECT user_id, scheduled_at_ms, bool_or(forwarded) AS marked FROM entries GROUP BY ALL),
delivered AS (
    SELECT user_id, scheduled_at_ms, count(*) AS times FROM archive
    WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT user_id, scheduled_at_ms, coalesce(times, 0) AS deliveries,
    CASE WHEN marked IS NULL THEN 'unknown'
        WHEN marked AND times IS NULL THEN 'lost' WHEN marked AND times = 1 THEN 'ok'
        WHEN marked THEN 'repeated' WHEN times IS NULL THEN 'held' ELSE 'unmarked' END AS status
FROM stored FULL JOIN delivered USING (user_id, scheduled_at_ms)
WHERE scheduled_at_ms IS NOT NULL"""

ERASE_DELETED_CONTACTS = f"""
WITH {ARCHIVE_CTE}, {CONTACTS_CTE}
SELECT a.seq, a.user_id, a.reference, coalesce(c.deleted, false) AS erased,
    if(erased, NULL, a.name) AS name, if(erased, NULL, a.telephone_number) AS telephone_number
FROM archive a LEFT JOIN last_writes c ON c.record_key = a.user_id WHERE a.status = 'valid'"""
