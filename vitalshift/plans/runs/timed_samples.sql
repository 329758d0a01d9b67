SELECT s.subject_id, s.activity_id, s.sample_index, s.heartrate,
       a.start_date + to_seconds(s.time_offset_sec) AS sample_ts_utc,
       count(s.heartrate) OVER (PARTITION BY s.subject_id, s.activity_id) = 0 AS lacks_heart_rate
FROM stg_activity_samples s
LEFT JOIN stg_activities a ON a.subject_id = s.subject_id AND a.id = s.activity_id
