WITH labels AS (
    SELECT night.subject_id, night.id,
           'Regime ' || 1 + count(DISTINCT boundary_date) FILTER (signal_name = 'average_hrv') AS regime_hrv,
           'Regime ' || 1 + count(DISTINCT boundary_date) FILTER (signal_name = 'lowest_heart_rate') AS regime_resting_hr
    FROM main_sleep_per_day night
    LEFT JOIN regime_boundaries b
           ON b.subject_id = night.subject_id AND boundary_date < coalesce(activity_date, 'infinity')
    GROUP BY ALL
)
SELECT subject_id, activity_date, average_hrv, lowest_heart_rate, sleep_efficiency, readiness_score, hrv_balance,
       total_sleep_duration, deep_sleep_duration, rem_sleep_duration, light_sleep_duration, bedtime_start, bedtime_end,
       workout_count, total_distance_meters, total_kilojoules, total_elapsed_time, sport_types,
       regime_hrv, regime_resting_hr,
       avg(average_hrv) OVER hrv AS regime_hrv_mean, stddev(average_hrv) OVER hrv AS regime_hrv_sd,
       regime_hrv_mean + regime_hrv_sd AS regime_hrv_upper, regime_hrv_mean - regime_hrv_sd AS regime_hrv_lower,
       min(average_hrv) OVER hrv AS regime_hrv_min, max(average_hrv) OVER hrv AS regime_hrv_max,
       avg(lowest_heart_rate) OVER rhr AS regime_rhr_mean, stddev(lowest_heart_rate) OVER rhr AS regime_rhr_sd,
       regime_rhr_mean + regime_rhr_sd AS regime_rhr_upper, regime_rhr_mean - regime_rhr_sd AS regime_rhr_lower,
       min(lowest_heart_rate) OVER rhr AS regime_rhr_min, max(lowest_heart_rate) OVER rhr AS regime_rhr_max,
       avg(sleep_efficiency) OVER whole AS regime_sleep_mean, stddev(sleep_efficiency) OVER whole AS regime_sleep_sd,
       regime_sleep_mean + regime_sleep_sd AS regime_sleep_upper,
       regime_sleep_mean - regime_sleep_sd AS regime_sleep_lower,
       min(sleep_efficiency) OVER whole AS regime_sleep_min, max(sleep_efficiency) OVER whole AS regime_sleep_max,
       avg(readiness_score) OVER whole AS regime_readiness_mean,
       stddev(readiness_score) OVER whole AS regime_readiness_sd,
       regime_readiness_mean + regime_readiness_sd AS regime_readiness_upper,
       regime_readiness_mean - regime_readiness_sd AS regime_readiness_lower,
       min(readiness_score) OVER whole AS regime_readiness_min, max(readiness_score) OVER whole AS regime_readiness_max
FROM main_sleep_per_day
JOIN labels USING (subject_id, id)
LEFT JOIN daily_activity_load USING (subject_id, activity_date)
WINDOW hrv AS (PARTITION BY subject_id, regime_hrv), rhr AS (PARTITION BY subject_id, regime_resting_hr),
       whole AS (PARTITION BY subject_id)
