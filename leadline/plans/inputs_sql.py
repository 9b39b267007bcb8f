"""DuckDB SQL common table expressions that decode the logs for the other SQL modules."""

from collections.abc import Mapping

QUOTE_NUMERIC_FIELDS = {"quotesNumber": "INT"}
REQUEST_NUMERIC_FIELDS = {
    "quotesNumber": "INT",
    "deduplicatedNumber": "BIGINT",
    "scheduledAt": "BIGINT",
}


def _decode_log_sql(table: str, numeric_fields: Mapping[str, str]) -> str:
    """Build a subquery adding ``ts_ms``, ``status``, the JSON ``object`` and, if valid, its copy ``doc``."""
    invalid_number_conditions = [
        f"""((object ->> '{field}') IS NOT NULL
            AND NOT (regexp_full_match(object ->> '{field}', '-?[0-9]+')
                AND try_cast(object ->> '{field}' AS {sql_type}) IS NOT NULL))"""
        for field, sql_type in numeric_fields.items()
    ]
    return f"""(
        SELECT *, CASE WHEN status = 'valid' THEN object END AS doc
        FROM (
            SELECT *, epoch_ms(ts) AS ts_ms,
                CASE WHEN payload IS NULL THEN 'null_payload'
                    WHEN object IS NULL THEN 'not_object'
                    WHEN {" OR ".join(invalid_number_conditions) or "false"} THEN 'bad_number'
                    ELSE 'valid' END AS status
            FROM (
                SELECT DISTINCT *,
                    CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]')
                        THEN payload END AS object
                FROM {table})))"""


def _decode_requests_sql(table: str) -> str:
    return f"""(
        SELECT *, doc ->> 'userId' AS user_id, doc ->> 'reference' AS reference,
            coalesce((doc ->> 'quotesNumber')::INT, 0) AS quotes_number,
            doc ->> '$.contactDetails.name' AS name,
            doc ->> '$.contactDetails.telephoneNumber' AS telephone_number,
            (doc ->> 'contactDetails') IS NOT NULL AS has_contact_details,
            coalesce((doc ->> 'deduplicatedNumber')::BIGINT, 0) AS deduplicated_number,
            (doc ->> 'scheduledAt')::BIGINT AS scheduled_at_ms,
            coalesce((doc ->> 'forwarded')::BOOLEAN, false) AS forwarded
        FROM {_decode_log_sql(table, REQUEST_NUMERIC_FIELDS)})"""


def tokenize_sql(text_expr: str) -> str:
    """Build SQL to split text into words. Replaces U+0130, whose dot DuckDB drops on lowercasing."""
    return f"regexp_extract_all(lower(replace({text_expr}, chr(304), 'i' || chr(775))), '[a-z0-9_]+')"


def utc_date_sql(ms_expr: str) -> str:
    """Build SQL to convert epoch milliseconds to a UTC date."""
    return f"epoch_ms({ms_expr})::DATE"


def json_object_sql(**members: str) -> str:
    """Build SQL for a compact JSON object from already serialized members, omitting nulls."""
    pairs = ", ".join(f"""'"{name}":' || {value}""" for name, value in members.items())
    return f"'{{' || concat_ws(',', {pairs}) || '}}'"


WORDS_CTE = f"""
all_words AS (
    SELECT seq, epoch_ms(ts) AS ts_ms, epoch_ms(sent_at) AS sent_ms, record_key,
        unnest(found) AS word, (generate_subscripts(found, 1) - 1)::INT AS pos
    FROM (SELECT *, {tokenize_sql("payload")} AS found FROM text_lines)),
long_words AS (SELECT * FROM all_words WHERE length(word) > 5)"""

QUOTES_CTE = f"""
quote_records AS (
    SELECT *, doc ->> 'eventId' AS event_id, doc ->> 'reference' AS reference,
        doc ->> 'userId' AS user_id,
        CASE WHEN status = 'valid' THEN coalesce((doc ->> 'quotesNumber')::INT, 0) END
            AS quotes_number
    FROM {_decode_log_sql("quotes_created", QUOTE_NUMERIC_FIELDS)}),
quotes AS (SELECT * FROM quote_records WHERE status = 'valid'),
clock AS (SELECT max(epoch_ms(ts)) AS now_ms FROM quotes_created)"""

CONTACTS_CTE = f"""
contact_records AS (
    SELECT *, payload IS NULL AS deleted, doc ->> 'id' AS contact_id, doc ->> 'name' AS name,
        doc ->> 'telephoneNumber' AS telephone_number
    FROM {_decode_log_sql("contact_details", {})}),
writes AS (
    SELECT * FROM contact_records
    WHERE record_key IS NOT NULL AND status IN ('valid', 'null_payload')),
last_writes AS (
    SELECT * FROM writes
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY ts_ms DESC, seq DESC) = 1),
live AS (SELECT * FROM last_writes WHERE NOT deleted)"""

LEADS_CTE = f"""{QUOTES_CTE}, {CONTACTS_CTE},
matched AS (
    SELECT q.*, c.seq AS contact_seq, c.ts_ms AS contact_ms, c.deleted, c.contact_id, c.name,
        c.telephone_number
    FROM quotes q
    ASOF LEFT JOIN (
        SELECT * FROM writes
        QUALIFY row_number() OVER (PARTITION BY record_key, ts_ms ORDER BY seq DESC) = 1
    ) c ON q.user_id = c.record_key AND q.ts_ms >= c.ts_ms),
joined AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, seq) - 1 AS earlier,
        count(*) OVER (PARTITION BY user_id) - 1 AS repeats,
        min(ts_ms) OVER (PARTITION BY user_id) + 50000 AS due_ms
    FROM matched WHERE NOT deleted),
leads AS (SELECT * FROM joined WHERE earlier = 0),
released AS (
    SELECT * FROM leads
    JOIN (SELECT user_id, count(*) - 1 AS caught FROM joined WHERE ts_ms <= due_ms GROUP BY ALL)
        USING (user_id)
    WHERE due_ms < (FROM clock)),
replayed AS (
    SELECT q.*, c.contact_id, c.name, c.telephone_number,
        row_number() OVER (PARTITION BY user_id ORDER BY q.ts_ms, q.seq) - 1 AS earlier,
        min(q.ts_ms) OVER (PARTITION BY user_id) + 50000 AS due_ms
    FROM quotes q JOIN live c ON q.user_id = c.record_key)"""

ARCHIVE_CTE = f"""
archive AS {_decode_requests_sql("contact_requests")}"""

STORE_CTE = f"""
store_records AS {_decode_requests_sql("request_store_log")},
entries AS (
    SELECT * REPLACE (record_key AS user_id) FROM store_records
    WHERE record_key IS NOT NULL AND status IN ('valid', 'null_payload')
    QUALIFY status = 'valid' AND 1 = row_number() OVER (
        PARTITION BY partition_no, record_key ORDER BY ts_ms DESC, seq DESC)),
restored AS (
    SELECT user_id, quotes_number, reference, name, telephone_number, scheduled_at_ms,
        count(*) OVER same_user AS entries,
        (sum(deduplicated_number + 1) OVER same_user - 1)::BIGINT AS deduplicated_number,
        bool_or(forwarded) OVER same_user AS forwarded
    FROM entries
    WINDOW same_user AS (PARTITION BY user_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id ORDER BY scheduled_at_ms NULLS FIRST, partition_no))"""
