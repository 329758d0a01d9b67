SELECT endpoint, subject_id, id, page_id, position,
       -- The stored JSON escapes characters beyond U+FFFF as surrogate pairs.
       list_reduce(regexp_extract_all(record, '[\x{10000}-\x{10FFFF}]'),
                   lambda text, c: replace(text, c, printf('\u%X\u%X', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024)),
                   record::varchar) AS raw_json,
       fetched_at AS loaded_at
FROM page_deliveries
QUALIFY row_number() OVER (PARTITION BY endpoint, subject_id, id ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
