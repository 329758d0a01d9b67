SELECT night.* EXCLUDE (id, temperature_deviation, average_breath) RENAME (average_heart_rate AS oura_avg_heart_rate),
       avg_heart_rate AS apple_avg_heart_rate, max_heart_rate, min_heart_rate, hr_reading_count,
       arg_max(weight_kg, activity_date) OVER so_far AS weight_kg,
       arg_max(body_fat_pct, activity_date) OVER so_far AS body_fat_pct,
       arg_max(lean_body_mass_kg, activity_date) OVER so_far AS lean_body_mass_kg,
       arg_max(bmi, activity_date) OVER so_far AS bmi,
       workouts.* EXCLUDE (subject_id, activity_date)
FROM main_sleep_per_day night
LEFT JOIN daily_heart_rate USING (subject_id, activity_date)
LEFT JOIN daily_body_composition USING (subject_id, activity_date)
LEFT JOIN daily_activity_load workouts USING (subject_id, activity_date)
WINDOW so_far AS (PARTITION BY subject_id ORDER BY activity_date NULLS FIRST)
