WITH zoned AS (
    SELECT *, if(time_zone IN (SELECT name FROM pg_timezone_names()), time_zone, NULL) AS known_zone FROM watch_readings
), readings AS (
    -- DuckDB reads a repeated local time as its second occurrence; the first lies an hour before.
    SELECT subject_id, heart_rate, timezone(known_zone, reading_time) AS instant,
           timezone(known_zone, instant - INTERVAL 1 HOUR) = reading_time AS is_repeated,
           coalesce(timezone('UTC', instant) - to_hours(is_repeated::int), reading_utc) AS true_utc
    FROM zoned
)
SELECT s.subject_id, activity_id, sample_index, sample_ts_utc, heart_rate AS heartrate,
       abs(datediff('second', sample_ts_utc, true_utc)) AS backfill_gap_sec
FROM timed_samples s
LEFT JOIN readings r ON r.subject_id = s.subject_id
     AND true_utc BETWEEN sample_ts_utc - INTERVAL 5 SECOND AND sample_ts_utc + INTERVAL 5 SECOND
WHERE lacks_heart_rate
QUALIFY row_number() OVER (PARTITION BY s.subject_id, activity_id, sample_index
                           ORDER BY backfill_gap_sec, true_utc, heart_rate) = 1
