SELECT coalesce(cohort, 'unknown') AS cohort, activity_date, regime_hrv, regime_resting_hr, count(*) AS n_subjects,
       sum(average_hrv)::bigint AS hrv_sum, sum(lowest_heart_rate)::bigint AS rhr_sum,
       sum(sleep_efficiency)::bigint AS efficiency_sum, sum(readiness_score)::bigint AS readiness_sum,
       avg(COLUMNS('^regime_(hrv|rhr)_(mean|upper|lower)$'))
FROM mart_regime_labels
LEFT JOIN subjects USING (subject_id)
WHERE activity_date IS NOT NULL
GROUP BY ALL
