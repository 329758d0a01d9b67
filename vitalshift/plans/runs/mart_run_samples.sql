WITH coverage AS (
    SELECT subject_id, activity_id, count(heartrate) AS n_hr_samples, count(latitude) AS n_gps_samples,
           min(latitude) AS first_lat, min(longitude) AS first_lon, max(hr_source) AS hr_source
    FROM stg_samples_with_heart_rate
    GROUP BY ALL
)
SELECT subject_id, activity_id, name AS activity_name, sport_type, start_date, start_date_local,
       start_date_local::date AS local_date, elapsed_time, distance_meters, device_name, first_lat, first_lon,
       coverage.hr_source, n_hr_samples, n_gps_samples, sample_index, time_offset_sec,
       start_date + to_seconds(time_offset_sec) AS sample_ts_utc, heartrate, cadence_spm, velocity_mps, altitude_m,
       grade_pct, distance_m, latitude, longitude, backfill_gap_sec
FROM stg_samples_with_heart_rate
JOIN coverage USING (subject_id, activity_id)
JOIN (SELECT *, id AS activity_id FROM stg_activities) USING (subject_id, activity_id)
WHERE is_moving AND sport_type IN ('Run', 'TrailRun', 'VirtualRun') AND elapsed_time >= 300 AND distance_meters > 0
  AND n_hr_samples > 0 AND n_gps_samples > 0
