SELECT subject_id, is_valid, activity_date, window_label,
       unnest(['distance_14d', 'elapsed_14d', 'kj_14d', 'workout_days_14d', 'acwr_distance', 'acwr_elapsed']) AS feature,
       unnest([distance_14d, elapsed_14d, kj_14d, workout_days_14d, acwr_distance, acwr_elapsed]) AS value
FROM window_labels
JOIN window_label_check USING (subject_id)
