SELECT subject_id, signal_name, cp_date, min(activity_date) FILTER (activity_date > cp_date) AS online_flag_date,
       online_flag_date - cp_date AS online_latency_days, latency_days AS rolling_latency_days,
       CASE WHEN online_latency_days IS NULL AND latency_days IS NULL THEN 'neither'
            WHEN online_latency_days = latency_days THEN 'tie'
            WHEN latency_days IS NULL OR online_latency_days < latency_days THEN 'online'
            ELSE 'rolling' END AS first_detector
FROM detection_latency
LEFT JOIN online_alerts USING (subject_id, signal_name)
GROUP BY subject_id, signal_name, cp_date, latency_days
