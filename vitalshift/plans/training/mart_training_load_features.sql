WITH days AS (
    SELECT subject_id, activity_date, regime_hrv, regime_resting_hr, average_hrv, lowest_heart_rate, readiness_score,
           ifnull(workout_count, 0) AS workout_count, ifnull(total_distance_meters, 0) AS distance_m,
           ifnull(total_elapsed_time, 0) AS elapsed_sec, ifnull(total_kilojoules, 0) AS kilojoules,
           (workout_count IS NOT NULL)::bigint AS is_workout_day
    FROM mart_regime_labels
)
SELECT *,
       sum(distance_m) OVER w7 AS distance_7d, (sum(elapsed_sec) OVER w7)::bigint AS elapsed_7d,
       sum(kilojoules) OVER w7 AS kj_7d, (sum(is_workout_day) OVER w7)::bigint AS workout_days_7d,
       sum(distance_m) OVER w14 AS distance_14d, (sum(elapsed_sec) OVER w14)::bigint AS elapsed_14d,
       sum(kilojoules) OVER w14 AS kj_14d, (sum(is_workout_day) OVER w14)::bigint AS workout_days_14d,
       sum(distance_m) OVER w28 AS distance_28d, (sum(elapsed_sec) OVER w28)::bigint AS elapsed_28d,
       (sum(is_workout_day) OVER w28)::bigint AS workout_days_28d, count(*) OVER w28 AS rows_in_28d_window,
       if(rows_in_28d_window = 28 AND distance_28d > 0, (distance_7d / 7) / (distance_28d / 28), NULL) AS acwr_distance,
       if(rows_in_28d_window = 28 AND elapsed_28d > 0, (elapsed_7d / 7) / (elapsed_28d / 28), NULL) AS acwr_elapsed
FROM days
WINDOW by_date AS (PARTITION BY subject_id ORDER BY activity_date NULLS LAST),
       w7 AS (by_date ROWS 6 PRECEDING), w14 AS (by_date ROWS 13 PRECEDING), w28 AS (by_date ROWS 27 PRECEDING)
