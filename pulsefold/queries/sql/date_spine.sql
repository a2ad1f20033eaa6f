SELECT DISTINCT subject_id, end_date FROM parsed_records WHERE timed
