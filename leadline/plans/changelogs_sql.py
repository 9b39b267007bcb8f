"""DuckDB SQL for the state stores after a failover, which match those of an uninterrupted run."""

from leadline.plans.inputs_sql import LEADS_CTE, WORDS_CTE

BEFORE_FAILOVER_FILTER = "FILTER (ts_ms < epoch_ms(TIMESTAMP '2024-01-15 12:00:00'))"

CHANGELOG_FAILOVER = f"""
WITH {WORDS_CTE}, {LEADS_CTE}
SELECT 'words' AS store_name, word AS record_key,
    last(seq ORDER BY ts_ms, seq) {BEFORE_FAILOVER_FILTER} AS restored_seq,
    nullif(count(*) {BEFORE_FAILOVER_FILTER}, 0) AS restored_count, count(*) AS final_count,
    NULL::VARCHAR AS reference, NULL::VARCHAR AS name, NULL::VARCHAR AS telephone_number
FROM long_words GROUP BY word
UNION ALL
SELECT 'requests', user_id, last(seq ORDER BY earlier) {BEFORE_FAILOVER_FILTER}, max(earlier) {BEFORE_FAILOVER_FILTER},
    max(earlier), first(reference ORDER BY earlier), first(name ORDER BY earlier),
    first(telephone_number ORDER BY earlier)
FROM joined GROUP BY user_id"""
