SELECT subject_id, activity_id, sample_index, time_offset_sec,
       coalesce(own.heartrate::double, fill.heartrate) AS heartrate,
       CASE WHEN own.heartrate IS NOT NULL THEN 'strava'
            WHEN fill.heartrate IS NOT NULL THEN 'apple_watch_backfill' END AS hr_source,
       backfill_gap_sec, cadence_spm, velocity_mps, altitude_m, grade_pct, distance_m, is_moving, latitude, longitude
FROM stg_activity_samples own
LEFT JOIN nearest_watch_readings fill USING (subject_id, activity_id, sample_index)
