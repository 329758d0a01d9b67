SELECT subject_id,
       max(mean) FILTER (signal_name = 'average_hrv' AND regime = 'Regime 1')
           - max(mean) FILTER (signal_name = 'average_hrv' AND regime = 'Regime 2') AS hrv_shift,
       max(mean) FILTER (signal_name = 'lowest_heart_rate' AND regime = 'Regime 1')
           - max(mean) FILTER (signal_name = 'lowest_heart_rate' AND regime = 'Regime 2') AS rhr_shift
FROM regime_summary
GROUP BY ALL
