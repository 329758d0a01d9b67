SELECT subject_id, id, source, start_date AS start_time, end_date AS end_time,
       value * if(type = 'HKQuantityTypeIdentifierBodyFatPercentage', 100, 1) AS value,
       type AS measurement_type, unit, raw_json, creation AS created_at
FROM raw_body_composition
