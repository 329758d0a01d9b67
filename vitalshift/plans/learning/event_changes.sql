WITH around AS (
    SELECT note_id, subject_id, event_kind, activity_date - event_date AS days, average_hrv AS hrv_change,
           lowest_heart_rate AS rhr_change, sleep_efficiency AS efficiency_change,
           temperature_deviation AS temperature_change
    FROM event_notes
    JOIN main_sleep_per_day USING (subject_id)
), changes AS (
    SELECT note_id, subject_id, event_kind,
           avg(COLUMNS('_change')) FILTER (days BETWEEN 1 AND 14) - avg(COLUMNS('_change')) FILTER (days BETWEEN -13 AND 0)
    FROM around
    GROUP BY note_id, subject_id, event_kind
)
SELECT * FROM changes WHERE COLUMNS('_change') IS NOT NULL
