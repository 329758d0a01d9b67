SELECT subject_id, id, day AS readiness_date,
       try_cast(round(try_cast(doc ->> 'score' AS double)) AS bigint) AS readiness_score,
       try_cast(doc ->> 'temperature_deviation' AS double) AS temperature_deviation,
       try_cast(doc ->> 'temperature_trend_deviation' AS double) AS temperature_trend_deviation,
       try_cast(round(try_cast(parts ->> 'activity_balance' AS double)) AS bigint) AS contrib_activity_balance,
       try_cast(round(try_cast(parts ->> 'body_temperature' AS double)) AS bigint) AS contrib_body_temperature,
       try_cast(round(try_cast(parts ->> 'hrv_balance' AS double)) AS bigint) AS contrib_hrv_balance,
       try_cast(round(try_cast(parts ->> 'previous_day_activity' AS double)) AS bigint) AS contrib_previous_day_activity,
       try_cast(round(try_cast(parts ->> 'previous_night' AS double)) AS bigint) AS contrib_previous_night,
       try_cast(round(try_cast(parts ->> 'recovery_index' AS double)) AS bigint) AS contrib_recovery_index,
       try_cast(round(try_cast(parts ->> 'resting_heart_rate' AS double)) AS bigint) AS contrib_resting_heart_rate,
       try_cast(round(try_cast(parts ->> 'sleep_balance' AS double)) AS bigint) AS contrib_sleep_balance,
       try_cast(regexp_extract(doc ->> 'timestamp', '^.{11}[\d:.]+') AS timestamp) AS readiness_timestamp,
       loaded_at
FROM (SELECT *, try_cast(raw_json AS json) AS doc, doc -> 'contributors' AS parts FROM raw_readiness)
QUALIFY row_number() OVER (PARTITION BY subject_id, id ORDER BY loaded_at DESC) = 1
