SELECT subject_id, raw_end AS end_date, end_clock AS wall_clock, ended_at AS instant
FROM parsed_records
