SELECT subject_id, heart_rate, start_date AS reading_time, time_zone,
       start_date + to_hours(coalesce(utc_shift_hours, 5)) AS reading_utc
FROM raw_heart_rate
JOIN subjects USING (subject_id)
WHERE source = watch_source AND heart_rate IS NOT NULL
