SELECT subject_id, x.signal_name, y.activity_date - x.activity_date AS lag_days, count(*) AS n_pairs,
       CASE WHEN count(*) < 3 OR min(x.value) = max(x.value) OR min(y.value) = max(y.value) THEN NULL
            WHEN abs(corr(x.value, y.value)) < 1e-9 THEN 0
            ELSE corr(x.value, y.value) END AS correlation
FROM signal_series x
JOIN signal_series y USING (subject_id)
WHERE x.signal_name != 'readiness_score' AND y.signal_name = 'readiness_score' AND lag_days BETWEEN 0 AND 14
GROUP BY ALL
