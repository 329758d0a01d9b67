SELECT subject_id, signal_name, activity_date, value, count(*) OVER recent AS n_window,
       if(n_window >= 10, avg(value) OVER recent, NULL) AS rolling_mean,
       if(n_window >= 10, stddev(value) OVER recent, NULL) AS rolling_sd
FROM signal_series
WINDOW recent AS (PARTITION BY subject_id, signal_name ORDER BY position ROWS 29 PRECEDING)
