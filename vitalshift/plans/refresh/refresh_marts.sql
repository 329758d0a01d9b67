-- A first run, which writes every row.
SELECT table_name, subject_id, count(*) AS row_count
FROM (SELECT 'daily_health_summary' AS table_name, subject_id FROM daily_health_summary
      UNION ALL SELECT 'mart_run_samples', subject_id FROM mart_run_samples
      UNION ALL SELECT 'mart_regime_labels', subject_id FROM mart_regime_labels
      UNION ALL SELECT 'mart_training_load_features', subject_id FROM mart_training_load_features)
GROUP BY ALL
