-- A data folder without marts, for which all is due.
SELECT table_name, subject_id, 'not_built' AS reason,
       string_agg(DISTINCT input_name, ', ' ORDER BY input_name) AS inputs
FROM input_rows JOIN mart_inputs USING (input_name)
GROUP BY table_name, subject_id
