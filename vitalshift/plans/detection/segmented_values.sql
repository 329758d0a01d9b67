SELECT v.*, 1 + count(c.cp_date) AS segment_no
FROM signal_series v
LEFT JOIN changepoints c ON c.subject_id = v.subject_id AND c.signal_name = v.signal_name AND cp_date < activity_date
GROUP BY ALL
