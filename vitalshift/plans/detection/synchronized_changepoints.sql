SELECT subject_id, a.signal_name AS signal_a, a.cp_date AS date_a, b.signal_name AS signal_b, b.cp_date AS date_b,
       b.cp_date - a.cp_date AS lag_days
FROM changepoints a
JOIN changepoints b USING (subject_id)
WHERE a.signal_name < b.signal_name AND abs(b.cp_date - a.cp_date) <= 7
