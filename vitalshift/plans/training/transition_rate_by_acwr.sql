WITH days AS (
    SELECT subject_id, signal_name,
           CASE WHEN acwr_elapsed IS NULL THEN 'unknown' WHEN 8 * elapsed_7d > 3 * elapsed_28d THEN 'high'
                ELSE 'normal' END AS acwr_band,
           EXISTS (SELECT 1 FROM changepoints c WHERE c.subject_id = v.subject_id AND c.signal_name = v.signal_name
                   AND cp_date - v.activity_date BETWEEN 0 AND 13) AS is_followed
    FROM signal_series v
    JOIN mart_training_load_features USING (subject_id, activity_date)
)
SELECT signal_name, acwr_band, count(*) AS n_days, count(DISTINCT subject_id) AS n_subjects,
       count(*) FILTER (is_followed) AS n_followed, avg(is_followed::int) AS rate
FROM days
GROUP BY ALL
