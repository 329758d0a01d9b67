SELECT subject_id, signal_name, regime, min(activity_date) AS first_date, max(activity_date) AS last_date,
       count(*) AS n_days, count(value) AS n_values, avg(value) AS mean, stddev(value) AS sd,
       min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT subject_id, activity_date,
           unnest(['average_hrv', 'lowest_heart_rate', 'sleep_efficiency', 'readiness_score']) AS signal_name,
           unnest([regime_hrv, regime_resting_hr, 'Regime 1', 'Regime 1']) AS regime,
           unnest([average_hrv, lowest_heart_rate, sleep_efficiency, readiness_score]) AS value
    FROM mart_regime_labels
)
GROUP BY ALL
