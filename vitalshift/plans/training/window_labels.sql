WITH marks AS (
    SELECT subject_id, boundary_date AS activity_date, list(signal_name) AS signals FROM regime_boundaries GROUP BY ALL
)
SELECT subject_id, activity_date,
       CASE WHEN list_contains(signals, 'lowest_heart_rate') THEN 'pre_rhr_transition'
            WHEN list_contains(signals, 'average_hrv') THEN 'pre_hrv_transition'
            WHEN activity_date - min(activity_date) OVER (PARTITION BY subject_id) < 13 THEN 'incomplete'
            ELSE 'comparison' END AS window_label,
       distance_14d, elapsed_14d, kj_14d, workout_days_14d, acwr_distance, acwr_elapsed
FROM mart_training_load_features
LEFT JOIN marks USING (subject_id, activity_date)
WHERE activity_date IS NOT NULL
