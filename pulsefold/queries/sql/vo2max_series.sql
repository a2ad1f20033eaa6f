SELECT subject_id, end_date, value FROM parsed_records WHERE timed AND type = 'VO2Max'
