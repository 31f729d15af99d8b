WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), ranked AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS original FROM payloads
), typed AS (
    SELECT *, strlen(payload) >= 1000 AND page_id IS DISTINCT FROM original AS is_revisit FROM ranked
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN original END AS refers_to
FROM typed
