SELECT c.subject_id, signal_name, cp_date, note_id, event_kind, note_text
FROM changepoints c
LEFT JOIN event_notes n ON n.subject_id = c.subject_id AND event_date = cp_date AND note_text != ''
QUALIFY row_number() OVER (PARTITION BY c.subject_id, signal_name, cp_date ORDER BY note_id DESC) = 1
