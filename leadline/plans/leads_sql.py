"""DuckDB SQL for the batch queries that deduplicate, delay and release leads."""

from leadline.plans.contacts_sql import GROUPS_CTE
from leadline.plans.inputs_sql import LEADS_CTE, QUOTES_CTE, utc_date_sql

DEDUP_FIRST = f"""
WITH {QUOTES_CTE},
firsts AS (
    SELECT * FROM quotes
    QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY ts_ms, seq) = 1)
SELECT f.seq, f.event_id, f.user_id, f.reference, f.quotes_number, count(q.seq) AS repeats,
    count(q.seq) FILTER (q.user_id IS DISTINCT FROM f.user_id
        OR q.reference IS DISTINCT FROM f.reference
        OR q.quotes_number != f.quotes_number) AS conflicts
FROM firsts f LEFT JOIN quotes q ON q.event_id = f.event_id AND q.seq != f.seq
GROUP BY ALL"""

DUPLICATE_LEDGER = f"""
WITH {LEADS_CTE}
SELECT user_id, seq, quotes_number, reference, name, telephone_number,
    repeats AS deduplicated_number
FROM leads"""

STAMP_DUE_TIME = f"""
WITH {LEADS_CTE} SELECT user_id, seq, due_ms AS scheduled_at_ms, false AS forwarded FROM leads"""

DELAYED_LEADS_BACKFILL = f"""
WITH {LEADS_CTE}
SELECT user_id, quotes_number, reference, name, telephone_number,
    count(*) OVER (PARTITION BY user_id) - 1 AS deduplicated_number, due_ms AS scheduled_at_ms,
    {utc_date_sql("due_ms")} AS due_day
FROM replayed WHERE ts_ms <= due_ms AND due_ms < (FROM clock) QUALIFY earlier = 0"""

LEDGER_MERGE = f"""
WITH {LEADS_CTE},
weeks AS (SELECT *, date_trunc('week', {utc_date_sql("ts_ms")})::DATE AS monday FROM joined)
SELECT user_id, seq, reference, repeats AS deduplicated_number, monday AS inserted_week,
    max(monday) OVER (PARTITION BY user_id) AS updated_week
FROM weeks QUALIFY earlier = 0"""

DELAYED_RELEASE = f"""
WITH {LEADS_CTE},
checks AS (
    SELECT *, (due_ms // interval_ms + 1) * interval_ms AS released_at_ms
    FROM (SELECT *, unnest([1000, 10000]) AS interval_ms FROM joined))
SELECT interval_ms, user_id, due_ms AS scheduled_at_ms, released_at_ms,
    count(*) - 1 AS deduplicated_number
FROM checks WHERE ts_ms <= released_at_ms AND released_at_ms <= (FROM clock) GROUP BY ALL"""

DELAY_SWEEP = f"""
WITH {LEADS_CTE},
delays AS (SELECT unnest([10, 50, 300, 3600, 86400]) AS delay_s),
holds AS (
    SELECT delay_s, user_id, due_ms - 50000 + 1000 * delay_s AS until_ms, ts_ms
    FROM (SELECT *, unnest((SELECT list(delay_s) FROM delays)) AS delay_s FROM joined)),
outcomes AS (
    SELECT delay_s, user_id, max(until_ms) < (FROM clock) AS gone, count(*) - 1 AS caught
    FROM holds WHERE ts_ms <= until_ms GROUP BY delay_s, user_id)
SELECT delay_s, count(*) FILTER (gone) AS released, count(*) FILTER (NOT gone) AS held,
    coalesce(sum(caught) FILTER (gone), 0)::BIGINT AS repeats_caught,
    count(*) FILTER (gone AND caught = 0) AS released_fresh
FROM delays LEFT JOIN outcomes USING (delay_s) GROUP BY delay_s"""

HELD_BACKLOG = f"""
WITH {LEADS_CTE},
moments AS (
    SELECT ts_ms AS at_ms, 1 AS starts FROM leads
    UNION ALL SELECT due_ms // 3600000 * 3600000, 0 FROM leads),
levels AS (
    SELECT *, sum(starts) OVER (ORDER BY at_ms RANGE 50000 PRECEDING) AS held FROM moments),
hours AS (
    SELECT at_ms // 3600000 * 3600000 AS hour_ms, sum(starts)::BIGINT AS started,
        max(held)::BIGINT AS peak_held
    FROM levels GROUP BY ALL)
SELECT *, (sum(started) OVER (ORDER BY hour_ms))::BIGINT AS stored_users FROM hours"""

LEAD_FUNNEL_DAILY = f"""
WITH {LEADS_CTE}
SELECT {utc_date_sql("r.ts_ms")} AS day, count(*) AS records,
    count(*) FILTER (r.payload IS NULL) AS null_payloads,
    count(*) FILTER (r.status IN ('not_object', 'bad_number')) AS malformed,
    count(*) FILTER (r.status = 'valid' AND j.seq IS NULL) AS missed,
    count(*) FILTER (j.earlier = 0) AS leads, count(*) FILTER (j.earlier > 0) AS repeats
FROM quote_records r LEFT JOIN joined j USING (seq) GROUP BY ALL"""

PARTITION_DUPLICATE_LEADS = f"""
WITH {LEADS_CTE}
SELECT user_id, j.partition_no, j.seq, l.seq AS lead_seq, j.ts_ms - l.ts_ms AS gap_ms
FROM joined j JOIN leads l USING (user_id)
QUALIFY j.earlier > 0 AND j.earlier = min(j.earlier) OVER (PARTITION BY user_id, j.partition_no)"""

LEADS_PER_PERSON = f"""
WITH RECURSIVE {LEADS_CTE}, {GROUPS_CTE}
SELECT group_id, seq, user_id, telephone_number, count(*) OVER person AS accounts,
    (sum(repeats + 1) OVER person - 1)::BIGINT AS deduplicated_number
FROM leads JOIN grouped ON grouped.record_key = leads.user_id
WINDOW person AS (PARTITION BY group_id)
QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY ts_ms, seq) = 1"""
