SELECT a.subject_id, a.id AS activity_id, count(sample_index) AS n_samples, count(heartrate) AS n_hr_samples,
       count(latitude) AS n_gps_samples, count(*) FILTER (is_moving) AS n_moving,
       CASE WHEN elapsed_time IS NULL OR elapsed_time < 300 THEN 'too_short'
            WHEN distance_meters IS NULL OR distance_meters <= 0 THEN 'no_distance'
            WHEN n_samples = 0 THEN 'no_samples'
            WHEN n_hr_samples = 0 THEN 'no_heart_rate'
            WHEN n_gps_samples = 0 THEN 'no_gps'
            WHEN n_moving = 0 THEN 'never_moving'
            ELSE 'included' END AS status
FROM stg_activities a
LEFT JOIN stg_samples_with_heart_rate s ON s.subject_id = a.subject_id AND s.activity_id = a.id
WHERE sport_type IN ('Run', 'TrailRun', 'VirtualRun')
GROUP BY a.subject_id, a.id, elapsed_time, distance_meters
