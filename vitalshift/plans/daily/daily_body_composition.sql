SELECT subject_id, start_date::date AS activity_date,
       arg_max(value, (start_date, value)) FILTER (type = 'HKQuantityTypeIdentifierBodyMass') AS weight_kg,
       arg_max(value * 100, (start_date, value)) FILTER (type = 'HKQuantityTypeIdentifierBodyFatPercentage') AS body_fat_pct,
       arg_max(value, (start_date, value)) FILTER (type = 'HKQuantityTypeIdentifierLeanBodyMass') AS lean_body_mass_kg,
       arg_max(value, (start_date, value)) FILTER (type = 'HKQuantityTypeIdentifierBodyMassIndex') AS bmi
FROM raw_body_composition
WHERE start_date IS NOT NULL
GROUP BY ALL
