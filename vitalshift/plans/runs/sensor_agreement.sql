SELECT subject_id, activity_id, count(*) AS n_pairs, count(DISTINCT sample_index) AS n_samples_matched,
       avg(heart_rate - heartrate) AS mean_diff, avg(abs(heart_rate - heartrate)) AS mean_abs_diff,
       max(abs(heart_rate - heartrate)) AS max_abs_diff
FROM timed_samples
JOIN watch_readings USING (subject_id)
WHERE heartrate IS NOT NULL AND abs(epoch_us(reading_utc) - epoch_us(sample_ts_utc)) <= 5000000
GROUP BY ALL
