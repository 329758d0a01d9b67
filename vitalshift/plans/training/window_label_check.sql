SELECT subject_id, count(*) FILTER (window_label = 'comparison') AS n_comparison,
       count(*) FILTER (window_label = 'incomplete') AS n_incomplete,
       count(*) FILTER (window_label = 'pre_hrv_transition') AS n_pre_hrv,
       count(*) FILTER (window_label = 'pre_rhr_transition') AS n_pre_rhr,
       n_pre_hrv = 1 AND n_pre_rhr = 1 AS is_valid
FROM window_labels
GROUP BY subject_id
