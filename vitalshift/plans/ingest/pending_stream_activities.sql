SELECT subject_id, id AS activity_id, start_date,
       row_number() OVER (PARTITION BY subject_id ORDER BY start_date NULLS LAST, id) AS fetch_order
FROM stg_activities
WHERE sport_type IN ('Run', 'TrailRun', 'VirtualRun')
  AND (subject_id, id) NOT IN (SELECT (subject_id, activity_id) FROM raw_streams)
