SELECT subject_id, id, name, sport_type, start_date, start_date::date AS activity_date, elapsed_time,
       try_cast(round(try_cast(doc ->> 'moving_time' AS double)) AS bigint) AS moving_time,
       distance AS distance_meters,
       try_cast(doc ->> 'total_elevation_gain' AS double) AS elevation_gain,
       try_cast(doc ->> 'average_speed' AS double) AS average_speed,
       try_cast(doc ->> 'average_watts' AS double) AS average_watts,
       try_cast(doc ->> 'weighted_average_watts' AS double) AS weighted_avg_watts,
       try_cast(doc ->> 'kilojoules' AS double) AS kilojoules,
       try_cast(doc ->> 'elev_high' AS double) AS elev_high,
       try_cast(doc ->> 'elev_low' AS double) AS elev_low,
       try_cast(doc ->> 'has_heartrate' AS boolean) AS has_heartrate,
       doc ->> 'device_name' AS device_name,
       try_cast(regexp_extract(doc ->> 'start_date_local', '^.{11}[\d:.]+') AS timestamp) AS start_date_local,
       loaded_at
FROM (SELECT *, try_cast(raw_json AS json) AS doc FROM raw_activities)
QUALIFY row_number() OVER (PARTITION BY subject_id, id ORDER BY loaded_at DESC) = 1
