WITH workouts AS (
    SELECT *, coalesce(start_date_local::date, activity_date) AS local_date FROM stg_activities
), calendar AS (
    SELECT subject_id, unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY))::date AS local_date
    FROM workouts
    GROUP BY subject_id
), days AS (
    SELECT subject_id, local_date, count(id) AS workout_count, sum(ifnull(distance_meters, 0)) AS distance_m,
           sum(ifnull(elapsed_time, 0))::bigint AS elapsed_sec
    FROM calendar
    LEFT JOIN workouts USING (subject_id, local_date)
    GROUP BY ALL
)
SELECT *, sum(distance_m) OVER w7 AS distance_7d, sum(distance_m) OVER w14 AS distance_14d,
       sum(distance_m) OVER w28 AS distance_28d, (sum(elapsed_sec) OVER w7)::bigint AS elapsed_7d,
       (sum(elapsed_sec) OVER w14)::bigint AS elapsed_14d, (sum(elapsed_sec) OVER w28)::bigint AS elapsed_28d,
       if(row_number() OVER by_date > 27 AND distance_28d > 0, (distance_7d / 7) / (distance_28d / 28), NULL) AS acwr_distance,
       if(row_number() OVER by_date > 27 AND elapsed_28d > 0, (elapsed_7d / 7) / (elapsed_28d / 28), NULL) AS acwr_elapsed
FROM days
WINDOW by_date AS (PARTITION BY subject_id ORDER BY local_date),
       w7 AS (by_date ROWS 6 PRECEDING), w14 AS (by_date ROWS 13 PRECEDING), w28 AS (by_date ROWS 27 PRECEDING)
