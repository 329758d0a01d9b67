SELECT subject_id, signal_name, segment_no,
       lag(max(activity_date), 1, min(activity_date)) OVER (PARTITION BY subject_id, signal_name ORDER BY segment_no)
           AS span_start,
       min(activity_date) AS first_date, max(activity_date) AS last_date, segment_no % 2 = 1 AS shaded,
       count(*) AS n, avg(value) AS mean, stddev(value) AS sd
FROM segmented_values
GROUP BY subject_id, signal_name, segment_no
