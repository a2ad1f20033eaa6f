SELECT subject_id, raw_value AS value, number FROM parsed_records
