WITH cells AS (
    SELECT * FROM window_feature_values WHERE is_valid AND window_label = 'comparison' AND value IS NOT NULL
), ranges AS (
    SELECT subject_id, feature, max(value) - min(value) <= 1e-9 * max(abs(value)) AS is_flat,
           if(is_flat, min(value) - 0.5, min(value)) AS low, if(is_flat, 1, max(value) - min(value)) / 20 AS width,
           unnest(range(1, 21)) AS bin_no
    FROM cells
    GROUP BY subject_id, feature
)
SELECT subject_id, feature, bin_no, low + (bin_no - 1) * width AS bin_low, low + bin_no * width AS bin_high,
       count(*) FILTER (value > low + (bin_no - 1 - 1e-9) * width
                        AND (bin_no = 20 OR value <= low + (bin_no - 1e-9) * width)) AS n_windows
FROM ranges
JOIN cells USING (subject_id, feature)
GROUP BY subject_id, feature, bin_no, low, width
