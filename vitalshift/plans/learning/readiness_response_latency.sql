WITH days AS (
    SELECT subject_id, activity_date,
           avg(readiness_score) OVER (by_date ROWS 13 PRECEDING) AS prior_mean,
           stddev(readiness_score) OVER (by_date ROWS 13 PRECEDING) AS prior_sd,
           avg(readiness_score) OVER (by_date ROWS 6 PRECEDING) AS smoothed,
           max(activity_date) OVER (PARTITION BY subject_id) AS last_night
    FROM main_sleep_per_day
    WHERE activity_date IS NOT NULL
    WINDOW by_date AS (PARTITION BY subject_id ORDER BY activity_date)
)
SELECT c.subject_id, signal_name, cp_date, cut.prior_mean, cut.prior_sd, later.activity_date AS response_date,
       later.activity_date - cp_date AS latency_days, later.smoothed - cut.prior_mean AS score_change,
       CASE WHEN later.activity_date IS NOT NULL THEN 'responded' WHEN cut.prior_sd IS NULL THEN 'no_baseline'
            WHEN cut.last_night - cp_date < 28 THEN 'unfinished' ELSE 'no_response' END AS outcome
FROM changepoints c
JOIN days cut ON cut.subject_id = c.subject_id AND cut.activity_date = cp_date
LEFT JOIN days later ON later.subject_id = c.subject_id AND later.activity_date - cp_date BETWEEN 1 AND 28
     AND abs(later.smoothed - cut.prior_mean) > cut.prior_sd + 1e-9
WHERE signal_name != 'readiness_score'
QUALIFY row_number() OVER (PARTITION BY c.subject_id, signal_name, cp_date ORDER BY later.activity_date) = 1
