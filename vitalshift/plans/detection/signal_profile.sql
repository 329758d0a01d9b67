SELECT subject_id, count(*) AS n_rows, min(activity_date) AS first_date, max(activity_date) AS last_date,
       last_date - first_date + 1 - count(DISTINCT activity_date) AS n_absent_days,
       count(*) - count(average_hrv) AS missing_average_hrv,
       count(*) - count(lowest_heart_rate) AS missing_lowest_heart_rate,
       count(*) - count(sleep_efficiency) AS missing_sleep_efficiency,
       count(*) - count(readiness_score) AS missing_readiness_score
FROM main_sleep_per_day
GROUP BY subject_id
