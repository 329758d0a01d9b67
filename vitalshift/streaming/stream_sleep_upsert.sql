SELECT * FROM raw_sleep QUALIFY row_number() OVER (PARTITION BY subject_id, id ORDER BY loaded_at DESC) = 1
