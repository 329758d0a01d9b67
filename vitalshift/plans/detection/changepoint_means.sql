SELECT subject_id, signal_name, cp_date,
       avg(value) FILTER (activity_date <= cp_date) AS before_mean,
       avg(value) FILTER (activity_date > cp_date) AS after_mean,
       abs(after_mean - before_mean) AS delta, 100 * delta / nullif(before_mean, 0) AS pct_change,
       if(after_mean < before_mean, '↓ DOWN', '↑ UP') AS direction
FROM changepoints
JOIN signal_series USING (subject_id, signal_name)
GROUP BY subject_id, signal_name, cp_date
