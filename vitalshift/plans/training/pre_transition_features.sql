SELECT w.*
FROM window_labels w
JOIN window_label_check USING (subject_id)
WHERE is_valid AND window_label LIKE 'pre%'
