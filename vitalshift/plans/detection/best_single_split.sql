WITH splits AS (
    SELECT subject_id, signal_name, activity_date AS split_date,
           count(*) OVER head AS n_before, count(*) OVER tail AS n_after,
           avg(value) OVER head AS before_mean, avg(value) OVER tail AS after_mean,
           n_before * var_pop(value) OVER head + n_after * var_pop(value) OVER tail AS total,
           (n_before + n_after) * var_pop(value) OVER (PARTITION BY subject_id, signal_name) AS unsplit
    FROM signal_series
    WINDOW head AS (PARTITION BY subject_id, signal_name ORDER BY position),
           tail AS (PARTITION BY subject_id, signal_name ORDER BY position ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
), best AS (
    SELECT * FROM splits
    WHERE n_before >= 14 AND n_after >= 14 AND unsplit > 0
    QUALIFY total <= min(total) OVER (PARTITION BY subject_id, signal_name) * (1 + 1e-9)
)
SELECT * EXCLUDE (total, unsplit), 1 - total / unsplit AS explained_share
FROM best
QUALIFY row_number() OVER (PARTITION BY subject_id, signal_name ORDER BY split_date) = 1
