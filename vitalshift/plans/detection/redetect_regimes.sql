SELECT subject_id, signal_name, activity_date, value, 'Regime ' || segment_no AS regime, mean AS regime_mean,
       sd AS regime_sd, mean + sd AS regime_upper, mean - sd AS regime_lower,
       abs(value - mean) > sd + 1e-9 AS outside_band
FROM segmented_values
JOIN regime_segments USING (subject_id, signal_name, segment_no)
