SELECT subject_id, type, unit, value, start_date AS start_datetime, end_date AS end_datetime
FROM raw_records
