SELECT subject_id, count(*) AS n_pending, count(*) FILTER (outcome = 'loaded') AS n_loaded,
       count(*) FILTER (outcome = 'no_streams') AS n_no_streams, count(*) FILTER (outcome = 'waiting') AS n_waiting,
       count(*) FILTER (outcome = 'failed') AS n_failed
FROM pending_fetches
GROUP BY ALL
