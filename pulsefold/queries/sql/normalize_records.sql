SELECT subject_id, type, unit, value, raw_value,
       start_datetime, end_datetime, elapsed_seconds, start_date, end_date
FROM parsed_records
