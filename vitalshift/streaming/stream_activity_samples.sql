SELECT * FROM stg_activity_samples
