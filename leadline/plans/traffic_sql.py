"""DuckDB SQL equivalents of the exact (non-approximate) traffic queries."""

from leadline.plans.inputs_sql import QUOTES_CTE

TOP_REPEAT_USERS = f"""
WITH {QUOTES_CTE}
SELECT user_id, (row_number() OVER (ORDER BY count(*) DESC, user_id))::INT AS user_rank,
    count(*) AS quotes, count(DISTINCT event_id) AS events, sum(quotes_number)::BIGINT AS offers,
    count(*) / sum(count(*)) OVER () AS share
FROM quotes WHERE user_id IS NOT NULL GROUP BY user_id QUALIFY user_rank <= 100"""

QUOTE_FLOOD_ALERTS = f"""
WITH {QUOTES_CTE}
SELECT user_id, (ts_ms // 60000 - minutes_back) * 60000 AS window_ms, count(*) AS quotes,
    sum(quotes_number)::BIGINT AS offers
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM quotes WHERE user_id IS NOT NULL)
GROUP BY ALL HAVING count(*) >= 10"""
