WITH days AS (
    SELECT *, activity_date - min(activity_date) OVER (PARTITION BY subject_id) >= 13
              AND (subject_id, activity_date) NOT IN (SELECT (subject_id, cp_date) FROM changepoints) AS is_ordinary
    FROM window_feature_values
)
SELECT c.subject_id, signal_name, cp_date, pre.feature, pre.value AS pre_value, count(other.value) AS comparison_n,
       100 * avg((other.value <= pre.value + 1e-9 * abs(pre.value))::int) AS percentile
FROM changepoints c
JOIN days pre ON pre.subject_id = c.subject_id AND pre.activity_date = cp_date
LEFT JOIN days other ON other.subject_id = c.subject_id AND other.feature = pre.feature AND other.is_ordinary
GROUP BY ALL
