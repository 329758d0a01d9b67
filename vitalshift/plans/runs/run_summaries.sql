SELECT subject_id, activity_id, local_date, hr_source, count(*) AS n_samples, count(heartrate) AS n_with_hr,
       avg(heartrate) AS avg_heartrate, max(heartrate) AS max_heartrate, avg(velocity_mps) AS avg_velocity_mps,
       avg(cadence_spm) AS avg_cadence_spm,
       avg(heartrate) FILTER (2 * time_offset_sec < elapsed_time) AS first_half_hr,
       avg(heartrate) FILTER (2 * time_offset_sec >= elapsed_time) AS second_half_hr
FROM mart_run_samples
GROUP BY ALL
