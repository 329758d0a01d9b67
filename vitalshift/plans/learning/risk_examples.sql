SELECT subject_id, activity_date,
       (EXISTS (SELECT 1 FROM changepoints c WHERE c.subject_id = d.subject_id AND cp_date - activity_date BETWEEN 0 AND 13
                AND signal_name IN ('average_hrv', 'lowest_heart_rate')))::bigint AS label,
       distance_14d, elapsed_14d, kj_14d, workout_days_14d, acwr_elapsed
FROM mart_training_load_features d
WHERE activity_date IS NOT NULL AND acwr_elapsed IS NOT NULL
