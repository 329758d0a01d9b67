SELECT subject_id, id, try_cast(raw_json ->> 'start_date' AS timestamp) AS start_date, mark AS high_water_mark,
       date_diff('day', try_cast(raw_json ->> 'start_date' AS timestamp), mark) AS days_behind_mark, page_id, loaded_at,
       if(is_stored, 'updated', 'inserted') AS action
FROM delivered_records
JOIN (SELECT subject_id, id FROM activity_load_outcomes WHERE fate = 'skipped') USING (subject_id, id)
LEFT JOIN (SELECT subject_id, max(start_date) AS mark FROM ingest_activities GROUP BY ALL) USING (subject_id)
LEFT JOIN (SELECT subject_id, id, true AS is_stored FROM ingest_activities) USING (subject_id, id)
WHERE endpoint = 'activities'
