-- Of tables that no load has changed yet.
SELECT table_name, subject_id, id AS record_id, max(loaded_at) AS loaded_at, NULL::bigint AS source_id,
       NULL::bigint AS position, 'given' AS loaded_by
FROM (
    SELECT 'raw_sleep' AS table_name, subject_id, id, loaded_at FROM raw_sleep
    UNION ALL SELECT 'raw_readiness', subject_id, id, loaded_at FROM raw_readiness
    UNION ALL SELECT 'raw_activities', subject_id, id, loaded_at FROM raw_activities
    UNION ALL SELECT 'raw_streams', subject_id, activity_id, loaded_at FROM raw_streams
)
GROUP BY ALL
