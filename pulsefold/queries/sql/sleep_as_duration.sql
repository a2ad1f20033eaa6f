SELECT subject_id, raw_value, elapsed_seconds, value, unit FROM parsed_records
