SELECT subject_id, source_name, end_date, stage, started_at, ended_at, elapsed_seconds
FROM parsed_records
WHERE stage != 'InBed' AND elapsed_seconds BETWEEN 1 AND 86399
