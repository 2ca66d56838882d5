WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload,
        CASE WHEN strlen(html) >= 1000 THEN max(page_id) OVER (PARTITION BY html) END AS keeper
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN nullif(keeper, page_id) IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(keeper, page_id) AS refers_to, url
FROM payloads
