SELECT subject_id, id, source, start_date AS start_time, end_date AS end_time, heart_rate, unit, raw_json,
       creation AS created_at
FROM raw_heart_rate
