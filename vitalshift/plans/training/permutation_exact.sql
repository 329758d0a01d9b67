WITH members AS (
    SELECT subject_id, feature, comparison_to, activity_date, value, window_label != 'comparison' AS is_pre
    FROM window_feature_values, unnest(['pre_hrv_transition', 'pre_rhr_transition', 'pre_combined']) t(comparison_to)
    WHERE is_valid AND window_label != 'incomplete'
      AND (window_label IN ('comparison', comparison_to) OR comparison_to = 'pre_combined')
), tests AS (
    SELECT subject_id, feature, comparison_to, count(value) FILTER (is_pre) AS n_pre,
           count(value) FILTER (NOT is_pre) AS n_comparison,
           avg(value) FILTER (is_pre) - avg(value) FILTER (NOT is_pre) AS observed_diff,
           sum(value) AS total, max(abs(value)) AS largest
    FROM members
    GROUP BY ALL
), splits AS (
    SELECT subject_id, feature, comparison_to, 1 AS n_pre, value AS chosen FROM members
    UNION ALL
    SELECT subject_id, feature, comparison_to, 2, a.value + b.value
    FROM members a
    JOIN members b USING (subject_id, feature, comparison_to)
    WHERE a.activity_date < b.activity_date AND comparison_to = 'pre_combined'
), flagged AS (
    SELECT *, abs(chosen / n_pre - (total - chosen) / n_comparison) >= abs(observed_diff) - 1e-9 * largest AS is_extreme
    FROM tests
    LEFT JOIN splits USING (subject_id, feature, comparison_to, n_pre)
)
SELECT subject_id, feature, comparison_to, n_pre, n_comparison, observed_diff,
       nullif(count(is_extreme), 0) AS n_splits, sum(is_extreme::int)::bigint AS n_extreme, avg(is_extreme::int) AS p_value
FROM flagged
GROUP BY ALL
