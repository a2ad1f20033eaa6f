SELECT subject_id, type, substr(type, 25) AS short_type FROM raw_records
