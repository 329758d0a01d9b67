WITH beliefs AS (
    SELECT *, lag(run_length) OVER by_date AS previous_run_length, row_number() OVER by_date - run_length + 1 AS position
    FROM online_changepoint_probability
    WINDOW by_date AS (PARTITION BY subject_id, signal_name ORDER BY activity_date)
)
SELECT subject_id, signal_name, beliefs.activity_date, run_length, previous_run_length,
       start.activity_date AS run_start_date
FROM beliefs
JOIN signal_series start USING (subject_id, signal_name, position)
WHERE run_length < previous_run_length
