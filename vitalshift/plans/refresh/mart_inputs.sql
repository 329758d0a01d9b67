SELECT table_name, unnest(input_names) AS input_name
FROM (VALUES ('daily_health_summary', ['raw_sleep', 'raw_heart_rate', 'raw_body_composition', 'raw_activities']),
             ('mart_run_samples', ['raw_streams', 'raw_activities', 'raw_heart_rate', 'subjects']),
             ('mart_regime_labels', ['raw_sleep', 'raw_activities', 'regime_boundaries']),
             ('mart_training_load_features', ['raw_sleep', 'raw_activities', 'regime_boundaries'])
     ) marts(table_name, input_names)
