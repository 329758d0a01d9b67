WITH around AS (
    SELECT subject_id, signal_name, cp_date, v.position - c.position AS step, value,
           avg(value) FILTER (step BETWEEN -13 AND 0) OVER (PARTITION BY subject_id, signal_name, cp_date) AS base
    FROM changepoints c
    JOIN signal_series v USING (subject_id, signal_name)
)
SELECT subject_id, signal_name, cp_date,
       avg(value - base) FILTER (step BETWEEN 1 AND 3) / stddev(value) AS early,
       avg(value - base) FILTER (step BETWEEN 4 AND 7) / stddev(value) AS middle,
       avg(value - base) FILTER (step BETWEEN 8 AND 14) / stddev(value) AS late
FROM around
GROUP BY ALL
