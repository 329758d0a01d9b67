SELECT subject_id, activity_id, sample_index, heart_rate AS heartrate,
       abs(datediff('second', sample_ts_utc, reading_utc)) AS backfill_gap_sec, reading_time
FROM timed_samples
JOIN watch_readings USING (subject_id)
WHERE lacks_heart_rate AND abs(epoch_us(reading_utc) - epoch_us(sample_ts_utc)) <= 5000000
QUALIFY row_number() OVER (PARTITION BY subject_id, activity_id, sample_index
                           ORDER BY backfill_gap_sec, reading_utc, heart_rate) = 1
