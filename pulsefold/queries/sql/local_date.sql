SELECT subject_id, raw_end AS end_date, end_clock::DATE AS local_date FROM parsed_records
