SELECT 'raw_sleep' AS input_name, subject_id, loaded_at FROM raw_sleep
UNION ALL SELECT 'raw_activities', subject_id, loaded_at FROM raw_activities
UNION ALL SELECT 'raw_streams', subject_id, loaded_at FROM raw_streams
UNION ALL SELECT 'raw_heart_rate', subject_id, loaded_at FROM raw_heart_rate
UNION ALL SELECT 'raw_body_composition', subject_id, loaded_at FROM raw_body_composition
UNION ALL SELECT 'subjects', subject_id, NULL FROM subjects
UNION ALL SELECT 'regime_boundaries', subject_id, NULL FROM regime_boundaries
