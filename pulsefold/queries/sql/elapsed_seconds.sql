SELECT subject_id, raw_start AS start_date, raw_end AS end_date, elapsed_seconds FROM parsed_records
