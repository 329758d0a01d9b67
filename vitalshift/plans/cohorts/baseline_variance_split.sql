WITH placed AS (
    SELECT v.*, coalesce(cohort, 'unknown') AS cohort FROM segmented_values v LEFT JOIN subjects USING (subject_id)
), means AS (
    SELECT *, avg(value) OVER (PARTITION BY cohort, signal_name) AS overall,
           avg(value) OVER (PARTITION BY subject_id, signal_name) AS personal,
           avg(value) OVER (PARTITION BY subject_id, signal_name, segment_no) AS regime
    FROM placed
)
SELECT cohort, signal_name, count(*) AS n_values, count(DISTINCT subject_id) AS n_subjects,
       count(DISTINCT (subject_id, segment_no)) AS n_regimes, avg(value) AS cohort_mean,
       avg((value - overall) ** 2) AS total_variance,
       avg((personal - overall) ** 2) / nullif(total_variance, 0) AS between_subject_share,
       avg((regime - personal) ** 2) / nullif(total_variance, 0) AS between_regime_share,
       avg((value - regime) ** 2) / nullif(total_variance, 0) AS within_regime_share
FROM means
GROUP BY cohort, signal_name
