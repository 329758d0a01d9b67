WITH cells AS (
    SELECT subject_id, feature, if(window_label = 'comparison', value, NULL) AS x,
           max(value) FILTER (window_label = 'pre_hrv_transition') OVER (PARTITION BY subject_id, feature) AS hrv,
           max(value) FILTER (window_label = 'pre_rhr_transition') OVER (PARTITION BY subject_id, feature) AS rhr
    FROM window_feature_values
    WHERE is_valid
)
SELECT subject_id, feature, count(x) AS comparison_n, avg(x) AS comparison_mean, median(x) AS comparison_median,
       stddev(x) AS comparison_std, min(x) AS comparison_min, max(x) AS comparison_max,
       hrv AS pre_hrv_value, 100 * avg((x <= hrv + 1e-9 * abs(hrv))::int) AS pre_hrv_percentile,
       rhr AS pre_rhr_value, 100 * avg((x <= rhr + 1e-9 * abs(rhr))::int) AS pre_rhr_percentile
FROM cells
GROUP BY subject_id, feature, hrv, rhr
