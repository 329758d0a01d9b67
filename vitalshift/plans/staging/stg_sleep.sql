SELECT subject_id, id, day AS sleep_date,
       doc ->> '$.type' AS sleep_type,
       try_cast(round(try_cast(doc ->> '$.readiness.score' AS double)) AS bigint) AS readiness_score,
       try_cast(round(try_cast(contributors ->> '$.activity_balance' AS double)) AS bigint) AS activity_balance,
       try_cast(round(try_cast(contributors ->> '$.hrv_balance' AS double)) AS bigint) AS hrv_balance,
       try_cast(round(try_cast(contributors ->> '$.resting_heart_rate' AS double)) AS bigint) AS resting_heart_rate_score,
       try_cast(round(try_cast(contributors ->> '$.sleep_balance' AS double)) AS bigint) AS sleep_balance,
       try_cast(round(try_cast(contributors ->> '$.body_temperature' AS double)) AS bigint) AS body_temperature_score,
       try_cast(doc ->> '$.readiness.temperature_deviation' AS double) AS temperature_deviation,
       try_cast(round(try_cast(doc ->> '$.efficiency' AS double)) AS bigint) AS efficiency,
       try_cast(round(try_cast(doc ->> '$.average_hrv' AS double)) AS bigint) AS average_hrv,
       try_cast(doc ->> '$.average_heart_rate' AS double) AS average_heart_rate,
       try_cast(round(try_cast(doc ->> '$.lowest_heart_rate' AS double)) AS bigint) AS lowest_heart_rate,
       try_cast(doc ->> '$.average_breath' AS double) AS average_breath,
       try_cast(round(try_cast(doc ->> '$.total_sleep_duration' AS double)) AS bigint) AS total_sleep_duration,
       try_cast(round(try_cast(doc ->> '$.deep_sleep_duration' AS double)) AS bigint) AS deep_sleep_duration,
       try_cast(round(try_cast(doc ->> '$.rem_sleep_duration' AS double)) AS bigint) AS rem_sleep_duration,
       try_cast(round(try_cast(doc ->> '$.light_sleep_duration' AS double)) AS bigint) AS light_sleep_duration,
       try_cast(round(try_cast(doc ->> '$.awake_time' AS double)) AS bigint) AS awake_time,
       try_cast(round(try_cast(doc ->> '$.latency' AS double)) AS bigint) AS sleep_latency,
       try_cast(regexp_extract(doc ->> '$.bedtime_start', '^.{11}[\d:.]+') AS timestamp) AS bedtime_start,
       try_cast(regexp_extract(doc ->> '$.bedtime_end', '^.{11}[\d:.]+') AS timestamp) AS bedtime_end,
       doc ->> '$.sleep_phase_5_min' AS sleep_phases,
       loaded_at
FROM (SELECT *, try_cast(raw_json AS json) AS doc, doc -> '$.readiness.contributors' AS contributors FROM raw_sleep)
QUALIFY row_number() OVER (PARTITION BY subject_id, id ORDER BY loaded_at DESC) = 1
