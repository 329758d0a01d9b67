WITH readable AS (
    SELECT *, if(endpoint = 'activities', json_extract(doc, '$[*]'), json_extract(doc, '$.data[*]')) AS records
    FROM (SELECT *, try_cast(body AS json) AS doc FROM api_pages)
    WHERE http_status = 200 AND endpoint IN ('sleep', 'daily_readiness', 'activities')
), flat AS (
    SELECT endpoint, subject_id, page_id, fetched_at, unnest(records) AS record, unnest(range(len(records))) AS position
    FROM readable
)
SELECT *, record ->> '$.id' AS id FROM flat WHERE id IS NOT NULL
