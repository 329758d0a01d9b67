SELECT subject_id, signal_name, activity_date, coalesce(cohort, 'unknown') AS cohort, value,
       count(*) OVER population AS population_n, 100 * cume_dist() OVER (population ORDER BY value) AS percentile
FROM signal_series
LEFT JOIN subjects USING (subject_id)
WINDOW population AS (PARTITION BY coalesce(cohort, 'unknown'), signal_name)
