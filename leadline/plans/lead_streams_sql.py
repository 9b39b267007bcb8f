"""DuckDB SQL for the expected output of the streaming lead jobs after all input is processed."""

from leadline.plans.inputs_sql import LEADS_CTE, STORE_CTE, WORDS_CTE, json_object_sql

CONTENT_COLUMNS = "quotes_number, reference, name, telephone_number"

ENRICHED_LEADS = f"""
WITH {LEADS_CTE} SELECT seq, record_key, contact_id AS user_id, {CONTENT_COLUMNS} FROM joined"""

LOOKUP_JOIN = f"""
WITH {LEADS_CTE} SELECT seq, record_key, contact_id AS user_id, {CONTENT_COLUMNS} FROM replayed"""

DEDUPLICATED_LEADS = f"""
WITH {LEADS_CTE}
SELECT user_id, seq, record_key, {CONTENT_COLUMNS}, 0::BIGINT AS deduplicated_number FROM leads"""

LEDGER_UPDATES = f"""
WITH {LEADS_CTE}
SELECT j.seq, user_id, l.seq AS lead_seq, l.reference AS lead_reference,
    j.earlier AS deduplicated_number, j.earlier = 0 AS fresh
FROM joined j JOIN leads l USING (user_id)"""

DELAYED_LEADS = f"""
WITH {LEADS_CTE}
SELECT user_id, {CONTENT_COLUMNS}, caught AS deduplicated_number, due_ms AS scheduled_at_ms,
    true AS forwarded
FROM released"""

CALLING_HOURS_LEADS = f"""
WITH {LEADS_CTE},
scheduled AS (
    SELECT user_id, {CONTENT_COLUMNS}, epoch_ms(due_ms) AS plain, epoch_ms(
        CASE WHEN hour(plain) < 8 THEN plain::DATE + INTERVAL 8 HOUR
            WHEN hour(plain) >= 20 THEN plain::DATE + INTERVAL 32 HOUR
            ELSE plain END) AS scheduled_at_ms
    FROM leads WHERE telephone_number IS NOT NULL)
SELECT user_id, {CONTENT_COLUMNS}, scheduled_at_ms,
    (SELECT count(*) - 1 FROM joined j WHERE j.user_id = s.user_id AND j.ts_ms <= scheduled_at_ms)
        AS deduplicated_number,
    scheduled_at_ms >= (FROM clock) AS released_idle
FROM scheduled s"""

DELAYED_LEADS_TAKEOVER = f"""
WITH {LEADS_CTE}, {STORE_CTE}
SELECT r.user_id, r.reference, r.scheduled_at_ms,
    r.deduplicated_number + count(j.seq) AS deduplicated_number, true AS restored
FROM restored r LEFT JOIN joined j ON j.user_id = r.user_id AND j.ts_ms <= r.scheduled_at_ms
WHERE NOT r.forwarded AND r.scheduled_at_ms < (FROM clock)
GROUP BY r.user_id, r.reference, r.scheduled_at_ms, r.deduplicated_number
UNION ALL
SELECT user_id, reference, due_ms, caught, false FROM released ANTI JOIN restored USING (user_id)"""

STATE_SNAPSHOT = f"""
WITH {LEADS_CTE}
SELECT user_id, {CONTENT_COLUMNS}, due_ms AS scheduled_at_ms, due_ms < (FROM clock) AS forwarded,
    repeats AS deduplicated_number
FROM leads"""

LEADS_WITH_EXPIRY = f"""
WITH RECURSIVE {LEADS_CTE},
chain AS (
    SELECT user_id, ts_ms, 1::BIGINT AS lead_no FROM leads
    UNION ALL
    SELECT user_id, min(j.ts_ms), lead_no + 1 FROM chain c JOIN joined j USING (user_id)
    WHERE j.ts_ms > c.ts_ms + 86400000 GROUP BY user_id, lead_no)
SELECT seq, user_id, lead_no, {CONTENT_COLUMNS} FROM chain JOIN joined USING (user_id, ts_ms)
QUALIFY row_number() OVER (PARTITION BY user_id, lead_no ORDER BY seq) = 1"""

DEBOUNCED_LEADS = f"""
WITH {LEADS_CTE},
gaps AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY earlier) AS gap FROM joined),
bursts AS (
    SELECT *, count(*) FILTER (gap > 50000) OVER (PARTITION BY user_id ORDER BY earlier) AS burst
    FROM gaps)
SELECT first(seq ORDER BY earlier) AS seq, user_id, first(reference ORDER BY earlier) AS reference,
    count(*) - 1 AS deduplicated_number, max(ts_ms) + 50000 AS scheduled_at_ms
FROM bursts GROUP BY user_id, burst HAVING max(ts_ms) + 50000 < (FROM clock)"""

MISSED_QUOTE_RECOVERY = f"""
WITH {LEADS_CTE}
SELECT q.seq, q.user_id, q.reference, c.seq AS contact_seq, c.name, c.telephone_number,
    c.ts_ms - q.ts_ms AS wait_ms
FROM matched q JOIN writes c ON c.record_key = q.user_id
WHERE q.deleted IS NOT false AND NOT c.deleted AND c.ts_ms - q.ts_ms BETWEEN 1 AND 50000
QUALIFY row_number() OVER (PARTITION BY q.seq ORDER BY c.ts_ms, c.seq) = 1"""

RELEASED_PAYLOAD = json_object_sql(
    userId="to_json(user_id)",
    quotesNumber="quotes_number",
    reference="to_json(reference)",
    contactDetails=json_object_sql(
        name="to_json(name)", telephoneNumber="to_json(telephone_number)"
    ),
    deduplicatedNumber="caught",
    scheduledAt="due_ms",
    forwarded="true",
)

BROKER_TOPIC_JOBS = f"""
WITH {WORDS_CTE}, {LEADS_CTE}
SELECT 'long_words' AS topic, seq, record_key, word AS payload FROM long_words
UNION ALL SELECT 'contact_requests', seq, user_id, {RELEASED_PAYLOAD} FROM released"""
