SELECT subject_id, signal_name, cp_date, mean AS prior_mean, sd AS prior_sd,
       min(activity_date) FILTER (activity_date > cp_date AND abs(rolling_mean - mean) > sd + 1e-9) AS flag_date,
       flag_date - cp_date AS latency_days
FROM changepoints
JOIN regime_segments USING (subject_id, signal_name)
JOIN rolling_baseline USING (subject_id, signal_name)
WHERE segment_no = ordinal
GROUP BY subject_id, signal_name, cp_date, mean, sd
