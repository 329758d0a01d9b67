WITH smoothed AS (
    SELECT subject_id, signal_name, now.activity_date, now.value,
           sum(past.value * if(past.position = 1, 1, 2 / 31) * pow(29 / 31, now.position - past.position)) AS ema
    FROM signal_series now
    JOIN signal_series past USING (subject_id, signal_name)
    WHERE past.position <= now.position
    GROUP BY ALL
)
SELECT * EXCLUDE (ema), lag(ema) OVER (PARTITION BY subject_id, signal_name ORDER BY activity_date) AS prior_ema, ema
FROM smoothed
