SELECT subject_id, activity_date, coalesce(workout_count, 0) AS workout_count,
       coalesce(total_distance_meters, 0) AS total_distance_meters, coalesce(hr_reading_count, 0) AS hr_reading_count,
       coalesce(weight_kg, body_fat_pct, lean_body_mass_kg, bmi) IS NOT NULL AS has_body_measure
FROM (
    SELECT *
    FROM daily_activity_load
    FULL JOIN daily_heart_rate USING (subject_id, activity_date)
    FULL JOIN daily_body_composition USING (subject_id, activity_date)
)
ANTI JOIN main_sleep_per_day USING (subject_id, activity_date)
