"""DuckDB SQL for the batch queries that join quotes to contacts."""

from leadline.plans.inputs_sql import LEADS_CTE, json_object_sql

LOOKUP_JOIN_ASOF = f"""
WITH {LEADS_CTE}
SELECT seq, user_id, contact_seq, ts_ms - contact_ms AS contact_age_ms, name, telephone_number
FROM joined"""

LOOKUP_JOIN_SENT_TIME = f"""
WITH {LEADS_CTE}
SELECT q.seq, q.user_id, c.seq AS contact_seq, c.name, c.telephone_number
FROM (SELECT *, coalesce(sent_at, ts) AS sent FROM quotes) q
ASOF JOIN (
    SELECT *, coalesce(sent_at, ts) AS sent FROM writes
    QUALIFY 1 = row_number() OVER (
        PARTITION BY record_key, coalesce(sent_at, ts) ORDER BY ts_ms DESC, seq DESC)
) c ON q.user_id = c.record_key AND q.sent >= c.sent
WHERE NOT c.deleted"""

ENRICHED_PAYLOAD = json_object_sql(
    userId="to_json(user_id)",
    quotesNumber="quotes_number",
    reference="to_json(reference)",
    contactDetails=json_object_sql(
        name="to_json(name)", telephoneNumber="to_json(telephone_number)"
    ),
)

PROJECT_REQUESTS = f"""
WITH {LEADS_CTE} SELECT seq, record_key, {ENRICHED_PAYLOAD} AS payload FROM replayed"""

MISSED_QUOTES = f"""
WITH {LEADS_CTE}
SELECT seq, user_id, reference,
    CASE WHEN user_id IS NULL THEN 'no_user'
        WHEN user_id NOT IN (SELECT record_key FROM writes) THEN 'unknown'
        WHEN contact_seq IS NULL THEN 'not_yet' ELSE 'deleted' END AS reason
FROM matched WHERE deleted IS NOT false"""

REPLAY_DRIFT = f"""
WITH {LEADS_CTE}
SELECT user_id, l.seq AS live_seq, r.seq AS replay_seq,
    CASE WHEN r.seq IS NULL THEN 'lost' WHEN l.seq IS NULL THEN 'gained'
        WHEN l.seq != r.seq THEN 'other_quote'
        WHEN l.name IS DISTINCT FROM r.name
            OR l.telephone_number IS DISTINCT FROM r.telephone_number THEN 'other_contact'
    END AS drift
FROM leads l FULL JOIN (FROM replayed WHERE earlier = 0) r USING (user_id)
WHERE drift IS NOT NULL"""

STALE_LEADS = f"""
WITH {LEADS_CTE}
SELECT l.user_id, if(c.deleted, 'deleted', 'changed') AS status, l.name AS held_name,
    l.telephone_number AS held_telephone_number, c.name AS due_name,
    c.telephone_number AS due_telephone_number
FROM leads l JOIN writes c ON c.record_key = l.user_id AND c.ts_ms <= l.due_ms
QUALIFY row_number() OVER (PARTITION BY l.user_id ORDER BY c.ts_ms DESC, c.seq DESC) = 1
    AND (c.deleted OR l.name IS DISTINCT FROM c.name
        OR l.telephone_number IS DISTINCT FROM c.telephone_number)"""
