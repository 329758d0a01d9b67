SELECT subject_id, activity_date, average_hrv, lowest_heart_rate, sleep_efficiency, readiness_score,
       regime_hrv, regime_resting_hr, COLUMNS('^regime_(hrv|rhr)_(mean|sd|upper|lower)$'),
       regime_sleep_mean, regime_readiness_mean
FROM mart_regime_labels
