"""DuckDB SQL for the expected output of the streaming word jobs after all input is processed."""

from leadline.plans.inputs_sql import WORDS_CTE, utc_date_sql

LONG_WORDS = f"WITH {WORDS_CTE} SELECT seq, pos, record_key, word FROM long_words"

LONG_WORD_COUNTS = f"WITH {WORDS_CTE} SELECT word, count(*) AS word_count FROM long_words GROUP BY word"

LONG_WORD_COUNTS_TAKEOVER = f"""
WITH {WORDS_CTE},
counted AS (
    SELECT record_key AS word, stored_count AS old, 0 AS new FROM word_store_log
    WHERE record_key IS NOT NULL
    QUALIFY stored_count IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY partition_no, record_key ORDER BY ts DESC, seq DESC)
    UNION ALL SELECT word, 0, 1 FROM long_words)
SELECT word, sum(old)::BIGINT AS restored_count, (sum(old) + sum(new))::BIGINT AS word_count
FROM counted GROUP BY word"""

STATE_LOOKUP = f"""
SELECT word, word_count IS NOT NULL AS found, word_count
FROM (SELECT DISTINCT record_key AS word FROM word_store_log WHERE record_key IS NOT NULL)
LEFT JOIN ({LONG_WORD_COUNTS}) USING (word)"""

COUNT_BY_VALUE = f"""
WITH {WORDS_CTE}
SELECT seq, pos, word,
    row_number() OVER (PARTITION BY word ORDER BY ts_ms, seq, pos) AS running_count
FROM long_words"""

FIRST_SEEN_WORDS = f"""
WITH {WORDS_CTE}
SELECT word, seq, record_key, pos, ts_ms AS first_ms FROM long_words
QUALIFY row_number() OVER (PARTITION BY word ORDER BY ts_ms, seq, pos) = 1"""

HOURLY_WORD_COUNTS = f"""
WITH {WORDS_CTE},
timed AS (SELECT *, CASE WHEN sent_ms < ts_ms THEN sent_ms ELSE ts_ms END AS at_ms FROM long_words)
SELECT epoch_ms(date_trunc('hour', epoch_ms(at_ms))) AS hour_ms, word, count(*) AS word_count
FROM timed WHERE ts_ms - at_ms <= 600000 GROUP BY ALL"""

LINE_LOG_ARCHIVE = f"""
SELECT seq, {utc_date_sql("epoch_ms(ts)")} AS day, epoch_ms(ts) AS ts_ms, epoch_ms(sent_at) AS sent_ms,
    partition_no, record_key, payload
FROM text_lines"""
