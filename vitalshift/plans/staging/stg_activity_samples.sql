WITH newest AS (
    SELECT subject_id, activity_id, stream_type, json_extract(try_cast(stream_json AS json), '$[*]') AS elements
    FROM raw_streams
    QUALIFY row_number() OVER (PARTITION BY subject_id, activity_id, stream_type ORDER BY loaded_at DESC) = 1
), flat AS (
    SELECT * EXCLUDE (elements), unnest(elements) AS element, unnest(range(len(elements))) AS sample_index FROM newest
), cells AS (
    SELECT *, try_cast(element ->> '$' AS double) AS number FROM flat
)
SELECT subject_id, activity_id, sample_index,
       try_cast(round(max(number) FILTER (stream_type = 'time')) AS bigint) AS time_offset_sec,
       try_cast(round(max(number) FILTER (stream_type = 'heartrate')) AS bigint) AS heartrate,
       try_cast(round(max(number) FILTER (stream_type = 'cadence')) AS bigint) AS cadence_spm,
       max(number) FILTER (stream_type = 'velocity_smooth') AS velocity_mps,
       max(number) FILTER (stream_type = 'altitude') AS altitude_m,
       max(number) FILTER (stream_type = 'grade_smooth') AS grade_pct,
       max(number) FILTER (stream_type = 'distance') AS distance_m,
       max(try_cast(element ->> '$' AS boolean)) FILTER (stream_type = 'moving') AS is_moving,
       max(try_cast(element ->> '$[0]' AS double)) FILTER (stream_type = 'latlng') AS latitude,
       max(try_cast(element ->> '$[1]' AS double)) FILTER (stream_type = 'latlng') AS longitude
FROM cells
GROUP BY ALL
