WITH days AS (
    SELECT subject_id, signal_name, abs(r.value - rolling_mean) > rolling_sd + 1e-9 AS rolling, outside_band AS regime
    FROM rolling_baseline r
    JOIN redetect_regimes USING (subject_id, signal_name, activity_date)
    WHERE rolling_mean IS NOT NULL
)
SELECT subject_id, signal_name, count(*) AS n_days, count(*) FILTER (rolling AND regime) AS n_both,
       count(*) FILTER (rolling > regime) AS n_rolling_only, count(*) FILTER (rolling < regime) AS n_regime_only,
       count(*) FILTER (NOT (rolling OR regime)) AS n_neither
FROM days
GROUP BY ALL
