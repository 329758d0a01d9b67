WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS largest
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id IS DISTINCT FROM (largest), 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', largest, NULL) AS refers_to
FROM payloads
