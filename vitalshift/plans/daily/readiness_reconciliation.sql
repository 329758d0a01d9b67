WITH feed AS (
    SELECT subject_id, readiness_date AS activity_date, last(readiness_score ORDER BY loaded_at, id) AS feed_score
    FROM stg_readiness
    GROUP BY ALL
)
SELECT subject_id, activity_date, readiness_score AS sleep_score, feed_score, feed_score - sleep_score AS score_diff,
       CASE WHEN sleep_score IS NULL AND feed_score IS NULL THEN 'no_score'
            WHEN sleep_score IS NULL THEN 'feed_only'
            WHEN feed_score IS NULL THEN 'sleep_only'
            ELSE if(score_diff = 0, 'equal', 'different') END AS status
FROM main_sleep_per_day
FULL JOIN feed USING (subject_id, activity_date)
WHERE activity_date IS NOT NULL
