"""DuckDB equivalents of the queries that can be expressed in SQL."""

DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
    first_value(doc_id) OVER equal AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER equal = 1 AS kept,
    sha256(content) AS text_sha256
FROM texts
WINDOW equal AS (PARTITION BY content ORDER BY n_points DESC, doc_id NULLS LAST)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
resolved AS (
    SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS kept
    FROM payloads
)
SELECT page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    if(page_id IS DISTINCT FROM kept, 'revisit', 'response') AS record_type,
    if(page_id IS DISTINCT FROM kept, kept, NULL) AS refers_to
FROM resolved
"""
