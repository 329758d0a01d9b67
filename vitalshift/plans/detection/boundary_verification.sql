SELECT subject_id, signal_name, boundary_date,
       first(cp_date ORDER BY abs(cp_date - boundary_date), cp_date) AS nearest_cp_date,
       nearest_cp_date - boundary_date AS offset_days,
       CASE WHEN offset_days IS NULL THEN 'unsupported' WHEN offset_days = 0 THEN 'confirmed' ELSE 'moved' END AS status
FROM regime_boundaries
LEFT JOIN changepoints USING (subject_id, signal_name)
WHERE signal_name IS NOT NULL AND boundary_date IS NOT NULL
GROUP BY subject_id, signal_name, boundary_date
