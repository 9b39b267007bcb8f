"""DuckDB SQL for the queries that decode, validate, convert and re-encode entire logs."""

from leadline.functions.conversion import FIRST_MS, LAST_MS
from leadline.plans.inputs_sql import (
    ARCHIVE_CTE,
    CONTACTS_CTE,
    QUOTES_CTE,
    STORE_CTE,
    json_object_sql,
)

ALL_LOGS_CTE = f"""{QUOTES_CTE}, {CONTACTS_CTE}, {STORE_CTE}, {ARCHIVE_CTE},
all_logs AS (
    SELECT 'quotes_created' AS log_name, false AS is_changelog, * FROM quote_records
    UNION ALL BY NAME
    SELECT 'contact_details' AS log_name, true AS is_changelog, * FROM contact_records
    UNION ALL BY NAME
    SELECT 'request_store_log' AS log_name, true AS is_changelog, * FROM store_records
    UNION ALL BY NAME
    SELECT 'contact_requests' AS log_name, false AS is_changelog, * FROM archive)"""

EVENT_SOURCE = f"""
WITH {QUOTES_CTE}
SELECT seq, ts_ms, record_key, status, event_id, reference, user_id, quotes_number
FROM quote_records"""

DECODE_JSON = f"""
WITH {QUOTES_CTE} SELECT seq, record_key, event_id, reference, user_id, quotes_number FROM quotes"""

STRICT_DECODE_STOP = f"""
WITH {ALL_LOGS_CTE},
flagged AS (
    SELECT *, bool_or(status IN ('not_object', 'bad_number')) OVER (
        PARTITION BY log_name, partition_no ORDER BY ts_ms, seq) AS blocked
    FROM all_logs WHERE log_name IN ('quotes_created', 'contact_details'))
SELECT log_name, partition_no, first(seq ORDER BY ts_ms, seq) FILTER (blocked) AS stop_seq,
    count(*) FILTER (NOT blocked) AS records_read, count(*) FILTER (blocked) AS records_blocked
FROM flagged GROUP BY ALL"""

PAYLOAD_QUARANTINE = f"""
WITH {ALL_LOGS_CTE}
SELECT log_name, seq, record_key, payload,
    CASE WHEN status IN ('not_object', 'bad_number') THEN status
        WHEN is_changelog AND record_key IS NULL THEN 'null_key'
        WHEN NOT is_changelog AND payload IS NULL THEN 'null_payload'
        WHEN NOT is_changelog AND user_id IS NULL THEN 'no_user' END AS reason
FROM all_logs WHERE reason IS NOT NULL"""

PAYLOAD_FIELD_CENSUS = f"""
WITH {ALL_LOGS_CTE}
SELECT log_name, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(kind)
        ELSE 'number' END AS json_type,
    count(*) AS records, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
FROM (
    SELECT log_name, ts_ms, unnest(json_keys(object)) AS field_name,
        unnest(json_type(object, '$.*')) AS kind
    FROM all_logs)
GROUP BY ALL"""

TEXT_SINK = "SELECT seq, record_key, payload FROM text_lines"

QUOTE_PAYLOAD = json_object_sql(
    eventId="to_json(event_id)",
    reference="to_json(reference)",
    userId="to_json(user_id)",
    quotesNumber="quotes_number",
)

EVENT_SINK = (
    f"WITH {QUOTES_CTE} SELECT seq, record_key, {QUOTE_PAYLOAD} AS payload FROM quotes"
)

DETAILS_PAYLOAD = json_object_sql(
    name="to_json(name)", telephoneNumber="to_json(telephone_number)"
)

REQUEST_PAYLOAD = json_object_sql(
    userId="to_json(user_id)",
    quotesNumber="quotes_number",
    reference="to_json(reference)",
    contactDetails=f"if(has_contact_details, {DETAILS_PAYLOAD}, NULL)",
    deduplicatedNumber="deduplicated_number",
    scheduledAt="scheduled_at_ms",
    forwarded="forwarded",
)

ENCODE_JSON = f"""
WITH {ARCHIVE_CTE}
SELECT seq, record_key, if(status = 'valid', {REQUEST_PAYLOAD}, NULL) AS payload
FROM archive WHERE status IN ('valid', 'null_payload')"""

TYPED_REQUEST_ARCHIVE = f"""
WITH {STORE_CTE},
typed AS (
    SELECT * REPLACE (
        CASE WHEN status IN ('not_object', 'bad_number') THEN 'malformed'
            WHEN scheduled_at_ms NOT BETWEEN {FIRST_MS} AND {LAST_MS} THEN 'malformed'
            ELSE status END AS status)
    FROM store_records)
SELECT seq, record_key, status,
    strftime(epoch_ms(if(status = 'valid', scheduled_at_ms, NULL)), '%Y-%m-%dT%H:%M:%S.%gZ')
        AS scheduled_utc,
    if(status = 'valid', {REQUEST_PAYLOAD}, NULL) AS payload
FROM typed"""

CONVERT_SCHEMA = f"""
WITH {ARCHIVE_CTE}
SELECT seq, user_id, quotes_number, reference, name, telephone_number, has_contact_details,
    deduplicated_number
FROM archive WHERE status = 'valid'"""

DROP_NULL_VALUES = f"""
WITH {CONTACTS_CTE}
SELECT seq, record_key, contact_id, name, telephone_number
FROM contact_records WHERE status = 'valid'"""

UNWRAP_OPTIONAL = f"""
WITH {STORE_CTE}
SELECT seq, record_key, name, telephone_number FROM store_records WHERE has_contact_details"""

REKEY_REQUESTS = f"""
WITH {ARCHIVE_CTE}
SELECT seq, record_key AS old_key, user_id AS record_key,
    row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, seq) - 1 AS user_pos, payload
FROM archive WHERE user_id IS NOT NULL"""
