SELECT subject_id, activity_date, count(*) AS workout_count, sum(distance_meters) AS total_distance_meters,
       sum(kilojoules) AS total_kilojoules, sum(elapsed_time)::bigint AS total_elapsed_time,
       sum(elevation_gain) AS total_elevation_gain,
       coalesce(string_agg(sport_type, ', ' ORDER BY start_date, id), '') AS sport_types
FROM stg_activities
WHERE activity_date IS NOT NULL
GROUP BY ALL
