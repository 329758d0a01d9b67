SELECT subject_id, page_id, fetched_at, id, position,
       CASE WHEN row_number() OVER (PARTITION BY subject_id, id ORDER BY fetched_at DESC, page_id DESC, position DESC) > 1
                 THEN 'superseded'
            WHEN mark IS NULL OR try_cast(record ->> 'start_date' AS timestamp) > mark THEN 'applied'
            ELSE 'skipped' END AS fate
FROM page_deliveries
LEFT JOIN (SELECT subject_id, max(start_date) AS mark FROM stg_activities GROUP BY ALL) USING (subject_id)
WHERE endpoint = 'activities'
