WITH whole AS (
    SELECT subject_id, signal_name, avg(value) AS mean, stddev(value) AS sd FROM signal_series GROUP BY ALL
)
SELECT subject_id, signal_name, cp_date,
       min(activity_date) FILTER (activity_date > cp_date AND abs(rolling_mean - mean) > sd) AS flag_date,
       flag_date - cp_date AS latency_days
FROM changepoints
JOIN whole USING (subject_id, signal_name)
JOIN rolling_baseline USING (subject_id, signal_name)
GROUP BY subject_id, signal_name, cp_date
