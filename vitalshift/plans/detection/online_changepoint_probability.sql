WITH RECURSIVE runs AS (
    -- After each value: every possible run, with its probability and its Normal-Gamma posterior.
    -- The run of length 0 is the one that the next value may start.
    SELECT subject_id, signal_name, 0::bigint AS position, value AS origin, 0::bigint AS length, 1::double AS p,
           value AS mu, 10::double AS rate
    FROM signal_series
    WHERE position = 1
    UNION ALL
    SELECT subject_id, signal_name, position, origin,
           if(fresh, 0, length + 1), if(fresh, 1, p), if(fresh, origin, next_mu), if(fresh, 10, next_rate)
    FROM (
        SELECT v.subject_id, v.signal_name, v.position, origin, length, 0.1 + length AS kappa, 1 + length / 2 AS shape,
               (kappa * mu + value) / (kappa + 1) AS next_mu,
               rate + kappa * (value - mu) ** 2 / (2 * (kappa + 1)) AS next_rate,
               r.p * if(length = 0, 1 / 30, 29 / 30) * sqrt(kappa / (kappa + 1))
                   * exp(lgamma(shape + 0.5) - lgamma(shape) + shape * ln(rate) - (shape + 0.5) * ln(next_rate)) AS weight,
               weight / sum(weight) OVER (PARTITION BY v.subject_id, v.signal_name) AS p,
               unnest(if(length = 0, [false, true], [false])) AS fresh
        FROM runs r
        JOIN signal_series v ON (v.subject_id, v.signal_name, v.position) = (r.subject_id, r.signal_name, r.position + 1)
    )
)
SELECT subject_id, signal_name, activity_date, max(p) FILTER (length = 1) AS p_change,
       first(length ORDER BY p DESC, length) AS run_length, sum(p * length) AS expected_run_length
FROM runs
JOIN signal_series USING (subject_id, signal_name, position)
WHERE length > 0
GROUP BY ALL
