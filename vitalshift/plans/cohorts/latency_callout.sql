SELECT coalesce(cohort, 'unknown') AS cohort, signal_name, count(*) AS n_changepoints,
       count(DISTINCT subject_id) AS n_subjects, count(*) - count(flag_date) AS n_never_flagged,
       avg(latency_days) AS mean_latency_days, median(latency_days) AS median_latency_days,
       max(latency_days) AS max_latency_days
FROM detection_latency
LEFT JOIN subjects USING (subject_id)
GROUP BY ALL
