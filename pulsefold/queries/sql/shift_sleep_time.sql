SELECT subject_id, raw_value AS value, raw_end AS end_date, end_datetime FROM parsed_records
