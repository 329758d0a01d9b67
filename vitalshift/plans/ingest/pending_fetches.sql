SELECT subject_id, activity_id, fetched_at, try_cast(body AS json) AS doc,
       CASE WHEN response_id IS NULL OR http_status = 429 THEN 'waiting'
            WHEN http_status = 404 OR (http_status = 200 AND json(doc)::varchar IN ('{}', '[]', 'null')) THEN 'no_streams'
            WHEN http_status = 200 AND list_distinct(json_type(doc, '$.*')) = ['OBJECT'] THEN 'loaded'
            ELSE 'failed' END AS outcome
FROM pending_stream_activities
LEFT JOIN stream_responses USING (subject_id, activity_id)
QUALIFY row_number() OVER (PARTITION BY subject_id, activity_id ORDER BY fetched_at DESC, response_id DESC) = 1
