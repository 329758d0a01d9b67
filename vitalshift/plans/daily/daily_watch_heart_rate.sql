WITH readings AS (
    SELECT subject_id, reading_time, heart_rate, count(*) AS copies FROM watch_readings GROUP BY ALL
)
SELECT subject_id, reading_time::date AS activity_date, count(*) AS n_readings,
       (sum(copies) - count(*))::bigint AS n_repeats, avg(heart_rate) AS avg_heart_rate,
       max(heart_rate) AS max_heart_rate, min(heart_rate) AS min_heart_rate
FROM readings
WHERE reading_time IS NOT NULL
GROUP BY ALL
