"""DuckDB SQL equivalents of the batch text-processing queries."""

from leadline.plans.inputs_sql import WORDS_CTE, utc_date_sql, tokenize_sql

TEXT_SOURCE = """
SELECT seq, epoch_ms(ts) AS ts_ms, partition_no, record_key, payload AS line FROM text_lines"""

EXPLODE_WORDS = f"WITH {WORDS_CTE} SELECT seq, pos, record_key, word FROM all_words"

FILTER_WORDS = f"WITH {WORDS_CTE} SELECT seq, pos, record_key, word FROM long_words"

DOCUMENT_WORD_COUNTS = f"""
SELECT word, count(*) AS word_count
FROM (SELECT unnest({tokenize_sql("text")}) AS word FROM documents)
WHERE length(word) > 5 GROUP BY word"""

WORD_LENGTH_PROFILE = f"""
WITH {WORDS_CTE},
lengths AS (
    SELECT length(word)::INT AS word_length, count(*) AS occurrences,
        count(DISTINCT word) AS distinct_words
    FROM all_words GROUP BY ALL)
SELECT *,
    (sum(occurrences) OVER longer - occurrences)::BIGINT AS longer_occurrences,
    (sum(distinct_words) OVER longer - distinct_words)::BIGINT AS longer_distinct_words
FROM lengths WINDOW longer AS (ORDER BY word_length DESC)"""

TOP_WORDS_BY_SENDER = f"""
WITH {WORDS_CTE}
SELECT record_key,
    (row_number() OVER (PARTITION BY record_key ORDER BY count(*) DESC, word))::INT AS word_rank,
    word, count(*) AS word_count, count(*) / sum(count(*)) OVER (PARTITION BY record_key) AS share
FROM long_words WHERE record_key IS NOT NULL
GROUP BY record_key, word QUALIFY word_rank <= 10"""

WORD_COUNTS_WITHOUT_RESENDS = f"""
WITH {WORDS_CTE},
originals AS (
    SELECT seq FROM text_lines
    QUALIFY sent_at IS NULL OR seq = min(seq) OVER (PARTITION BY sent_at, record_key, payload))
SELECT word, count(*) AS raw_count, count(originals.seq) AS word_count
FROM long_words LEFT JOIN originals USING (seq) GROUP BY word"""

WORD_COUNTS_MERGE = f"""
WITH {WORDS_CTE}
SELECT {utc_date_sql("coalesce(sent_ms, ts_ms)")} AS day, word, count(*) AS word_count,
    count(DISTINCT date_trunc('week', {utc_date_sql("ts_ms")})) AS loads
FROM long_words GROUP BY ALL"""
