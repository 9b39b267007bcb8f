"""DuckDB equivalents for the parts of the corpus queries that can be expressed in SQL."""

URL_RULE_MATCHES_SQL = """
WITH rules(verdict, domain, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL"""

DOCUMENT_AND_SOURCE_SIZES_SQL = r"""
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT *, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents)"""

_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"""

RANKED_DOCUMENTS_SQL = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, {_TERMS_SQL} FROM documents) GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf)::BIGINT AS length FROM postings GROUP BY ALL),
corpus AS (SELECT count(*) AS size, sum(length)::BIGINT AS terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * size + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus GROUP BY term, size),
scores AS (
    SELECT item_id, doc_id,
        sum(weight * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * length * size // terms))))
            ::BIGINT AS score
    FROM (SELECT DISTINCT * FROM (SELECT item_id, {_TERMS_SQL} FROM benchmark))
    JOIN weights USING (term) JOIN postings USING (term) JOIN lengths USING (doc_id), corpus
    GROUP BY item_id, doc_id)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""

ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            (('0x' || substr(sha1(payload), digit // 8 * 10 + 1, 10))::BIGINT
                >> (35 - digit % 8 * 5) & 31) + 1]
        FOR digit IN range(32)], '') AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload,
    min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id FROM pages)"""
