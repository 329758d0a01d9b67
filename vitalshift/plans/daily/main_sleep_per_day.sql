SELECT subject_id, sleep_date AS activity_date, id, sleep_type, readiness_score, hrv_balance, average_hrv,
       average_heart_rate, lowest_heart_rate, total_sleep_duration, deep_sleep_duration, rem_sleep_duration,
       light_sleep_duration, efficiency AS sleep_efficiency, temperature_deviation, average_breath, bedtime_start,
       bedtime_end
FROM stg_sleep
WHERE sleep_type = 'long_sleep'
QUALIFY row_number() OVER (PARTITION BY subject_id, sleep_date ORDER BY total_sleep_duration DESC NULLS FIRST, id) = 1
