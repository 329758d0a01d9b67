SELECT subject_id, start_date::date AS activity_date, avg(heart_rate) AS avg_heart_rate,
       max(heart_rate) AS max_heart_rate, min(heart_rate) AS min_heart_rate, count(*) AS hr_reading_count
FROM raw_heart_rate
WHERE start_date IS NOT NULL
GROUP BY ALL
