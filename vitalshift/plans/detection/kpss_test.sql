WITH residuals AS (
    SELECT *, count(*) OVER series AS n, value - avg(value) OVER series AS e
    FROM signal_series
    WINDOW series AS (PARTITION BY subject_id, signal_name)
), covariances AS (
    SELECT subject_id, signal_name, a.n, a.position - b.position AS i, sum(a.e * b.e) / a.n AS g
    FROM residuals a
    JOIN residuals b USING (subject_id, signal_name)
    WHERE a.position >= b.position
    GROUP BY 1, 2, 3, 4
), bandwidths AS (
    SELECT subject_id, signal_name, sum(if(i = 0, g, 2 * g)) AS s0, 2 * sum(i * g) AS s1,
           if(abs(s0) < 1e-12, n - 1, least(floor(1.1447 * cbrt(n * (s1 / s0) ** 2)), n - 1))::bigint AS used_lag
    FROM covariances
    WHERE i <= pow(n, 2 / 9) + 1e-9 AND n >= 4
    GROUP BY subject_id, signal_name, n
    HAVING max(g) > 0
), variances AS (
    SELECT subject_id, signal_name, used_lag, sum(if(i = 0, g, 2 * (1 - i / (used_lag + 1)) * g)) AS long_run
    FROM covariances
    JOIN bandwidths USING (subject_id, signal_name)
    WHERE i <= used_lag
    GROUP BY ALL
), walks AS (
    SELECT subject_id, signal_name, n, sum(total ** 2) AS squares
    FROM (SELECT *, sum(e) OVER (PARTITION BY subject_id, signal_name ORDER BY position) AS total FROM residuals)
    GROUP BY ALL
)
SELECT subject_id, signal_name, n, used_lag, squares / n ** 2 / long_run AS kpss_stat,
       CASE WHEN kpss_stat > 0.739 THEN 0.01
            WHEN kpss_stat > 0.574 THEN 0.025 - 0.015 * (kpss_stat - 0.574) / 0.165
            WHEN kpss_stat > 0.463 THEN 0.05 - 0.025 * (kpss_stat - 0.463) / 0.111
            WHEN kpss_stat > 0.347 THEN 0.10 - 0.05 * (kpss_stat - 0.347) / 0.116
            WHEN kpss_stat IS NOT NULL THEN 0.10 END AS kpss_p
FROM walks
LEFT JOIN variances USING (subject_id, signal_name)
