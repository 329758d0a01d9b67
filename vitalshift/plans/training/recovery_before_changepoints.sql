WITH days AS (
    SELECT subject_id, activity_date, feature,
           if(row_number() OVER by_date >= 14, avg(x) OVER (by_date ROWS 13 PRECEDING), NULL) AS value,
           (subject_id, activity_date) NOT IN (SELECT (subject_id, cp_date) FROM changepoints) AS is_ordinary
    FROM main_sleep_per_day
    UNPIVOT INCLUDE NULLS (x FOR feature IN (total_sleep_duration, sleep_efficiency, readiness_score))
    WHERE activity_date IS NOT NULL
    WINDOW by_date AS (PARTITION BY subject_id, feature ORDER BY activity_date)
)
SELECT c.subject_id, signal_name, cp_date, pre.feature, pre.value AS pre_value, count(other.value) AS comparison_n,
       100 * avg((other.value <= pre.value + 1e-9 * abs(pre.value))::int) AS percentile
FROM changepoints c
JOIN days pre ON pre.subject_id = c.subject_id AND pre.activity_date = cp_date
LEFT JOIN days other ON other.subject_id = c.subject_id AND other.feature = pre.feature AND other.is_ordinary
GROUP BY ALL
