WITH shifts AS (
    SELECT subject_id, signal_name, activity_date, activity_date AS cp_date,
           avg(value) OVER (by_date ROWS BETWEEN 1 FOLLOWING AND 14 FOLLOWING)
               - avg(value) OVER (by_date ROWS 13 PRECEDING) AS shift
    FROM main_sleep_per_day
    UNPIVOT INCLUDE NULLS (value FOR signal_name IN (average_hrv, lowest_heart_rate, sleep_efficiency, readiness_score))
    WHERE activity_date IS NOT NULL
    WINDOW by_date AS (PARTITION BY subject_id, signal_name ORDER BY activity_date)
), types AS (
    SELECT coalesce(cohort, 'unknown') AS cohort, signal_name,
           CASE WHEN rows_in_28d_window < 28 THEN 'unknown'
                WHEN elapsed_28d = 0 OR 4 * elapsed_7d / elapsed_28d < 0.8 THEN 'detraining'
                WHEN 4 * elapsed_7d / elapsed_28d > 1.5 THEN 'overload'
                ELSE 'steady' END AS load_type,
           count(*) AS n_changepoints, count(DISTINCT subject_id) AS n_subjects, avg(shift) AS mean_shift
    FROM changepoints
    JOIN shifts USING (subject_id, signal_name, cp_date)
    JOIN mart_training_load_features USING (subject_id, activity_date)
    LEFT JOIN subjects USING (subject_id)
    GROUP BY ALL
)
SELECT *, n_changepoints / sum(n_changepoints) OVER (PARTITION BY cohort, signal_name) AS share FROM types
