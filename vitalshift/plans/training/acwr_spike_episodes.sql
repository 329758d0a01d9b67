WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY activity_date) AS row_no,
           count(*) OVER (PARTITION BY subject_id) AS n_rows
    FROM mart_training_load_features
    WHERE activity_date IS NOT NULL
), high AS (
    SELECT *, row_no - row_number() OVER (PARTITION BY subject_id ORDER BY activity_date) AS island
    FROM days
    WHERE acwr_elapsed IS NOT NULL AND 8 * elapsed_7d > 3 * elapsed_28d
)
SELECT subject_id, min(activity_date) AS start_date, max(activity_date) AS end_date, count(*) AS n_days,
       max(acwr_elapsed) AS peak_acwr, sum(elapsed_sec)::bigint AS elapsed_sec, max(row_no) = max(n_rows) AS is_open
FROM high
GROUP BY subject_id, island
