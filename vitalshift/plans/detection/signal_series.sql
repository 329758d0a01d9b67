SELECT subject_id, signal_name, activity_date,
       row_number() OVER (PARTITION BY subject_id, signal_name ORDER BY activity_date) AS position,
       value::double AS value
FROM main_sleep_per_day
UNPIVOT (value FOR signal_name IN (average_hrv, lowest_heart_rate, sleep_efficiency, readiness_score))
WHERE activity_date IS NOT NULL
