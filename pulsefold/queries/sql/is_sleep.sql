SELECT subject_id, raw_value AS value, stage IS NOT NULL AS is_sleep FROM parsed_records
