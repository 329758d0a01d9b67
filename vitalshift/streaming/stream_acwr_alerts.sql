SELECT subject_id, local_date, elapsed_7d, elapsed_28d, acwr_elapsed
FROM training_load_calendar
WHERE acwr_elapsed IS NOT NULL AND 8 * elapsed_7d > 3 * elapsed_28d
