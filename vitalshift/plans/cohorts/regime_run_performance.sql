WITH effort AS (
    SELECT subject_id, activity_id AS id, sum(velocity_mps) AS velocity, sum(heartrate) AS beats
    FROM mart_run_samples
    WHERE velocity_mps > 0 AND heartrate > 0
    GROUP BY ALL
), placed AS (
    SELECT a.subject_id, a.id, signal_name, min(segment_no) AS segment_no, distance_meters, elapsed_time
    FROM stg_activities a
    JOIN run_eligibility e ON e.subject_id = a.subject_id AND e.activity_id = a.id
    JOIN regime_segments s ON s.subject_id = a.subject_id AND start_date_local::DATE BETWEEN span_start AND last_date
    WHERE status NOT IN ('too_short', 'no_distance')
    GROUP BY ALL
), totalled AS (
    SELECT subject_id, signal_name, segment_no, coalesce(cohort, 'unknown') AS cohort, mean AS regime_mean,
           count(id) AS n_runs, sum(distance_meters) / sum(elapsed_time) AS speed_mps,
           60 * sum(velocity) / sum(beats) AS meters_per_beat
    FROM regime_segments
    LEFT JOIN subjects USING (subject_id)
    LEFT JOIN placed USING (subject_id, signal_name, segment_no)
    LEFT JOIN effort USING (subject_id, id)
    GROUP BY ALL
), stepped AS (
    SELECT *, regime_mean - lag(regime_mean) OVER earlier AS x, speed_mps - lag(speed_mps) OVER earlier AS y
    FROM totalled
    WINDOW earlier AS (PARTITION BY subject_id, signal_name ORDER BY segment_no)
), shifted AS (
    SELECT * EXCLUDE (x, y), if(abs(x) < 1e-9, 0, x) AS mean_shift, if(abs(y) < 1e-9, 0, y) AS speed_shift
    FROM stepped
), related AS (
    SELECT cohort, signal_name, corr(mean_shift, speed_shift) AS r
    FROM shifted
    WHERE mean_shift IS NOT NULL AND speed_shift IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 3 AND max(mean_shift) - min(mean_shift) >= 1e-9 AND max(speed_shift) - min(speed_shift) >= 1e-9
)
SELECT shifted.*, if(abs(r) < 1e-9, 0, r) AS cohort_correlation
FROM shifted
LEFT JOIN related USING (cohort, signal_name)
